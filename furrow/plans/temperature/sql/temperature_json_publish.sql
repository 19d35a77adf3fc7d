SELECT log_partition, log_offset, device_id::VARCHAR AS record_key,
       '{"id":' || device_id || ', "temperature":' || temperature || '}' AS record_value, 'java' AS client
FROM temperature_telemetry
WHERE NOT is_tombstone AND device_id IS NOT NULL AND temperature IS NOT NULL
