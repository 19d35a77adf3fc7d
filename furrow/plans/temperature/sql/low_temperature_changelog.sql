SELECT log_partition, log_offset, record_key, (NOT is_tombstone AND temperature < 30) IS NOT TRUE AS is_delete,
       if(is_delete, NULL, device_id) AS device_id, if(is_delete, NULL, temperature) AS temperature
FROM temperature_telemetry
WHERE record_key IS NOT NULL
