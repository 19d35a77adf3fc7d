SELECT log_partition, log_offset, record_key, device_id, temperature
FROM temperature_telemetry
WHERE NOT is_tombstone AND temperature >= 30
