WITH register AS (
    SELECT *
    FROM device_changes
    WHERE record_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY record_key ORDER BY log_offset DESC) = 1 AND NOT is_tombstone
)
SELECT reading.log_partition, reading.log_offset, record_key, temperature,
       serial_no, model, temperature_threshold, latitude, longitude
FROM temperature_telemetry AS reading JOIN register USING (record_key)
WHERE NOT reading.is_tombstone
