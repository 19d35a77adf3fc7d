SELECT log_partition, log_offset, device_id, temperature,
       if(schema_version >= 2, humidity, NULL) AS humidity, if(schema_version = 3, read_at, NULL) AS read_at
FROM temperature_telemetry
WHERE NOT is_tombstone AND schema_version IN (1, 2, 3)
