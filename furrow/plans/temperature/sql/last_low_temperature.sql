SELECT record_key, device_id, temperature, record_ts
FROM temperature_telemetry
WHERE record_key IS NOT NULL AND NOT is_tombstone AND temperature < 30
QUALIFY row_number() OVER (PARTITION BY record_key ORDER BY log_offset DESC, log_partition DESC) = 1
