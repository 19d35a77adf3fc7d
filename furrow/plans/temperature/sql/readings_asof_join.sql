WITH versions AS (
    SELECT *
    FROM device_changes
    QUALIFY row_number() OVER (PARTITION BY record_key, record_ts ORDER BY log_offset DESC) = 1
), joined AS (
    SELECT reading.log_partition, reading.log_offset, reading.record_key, reading.temperature, device,
           CASE WHEN reading.record_key IS NULL THEN 'no_key'
                WHEN NOT EXISTS (FROM device_changes WHERE record_key = reading.record_key) THEN 'unknown'
                WHEN device.log_offset IS NULL THEN 'not_yet'
                WHEN device.is_tombstone THEN 'deleted'
                ELSE 'matched' END AS match_status
    FROM temperature_telemetry AS reading
    ASOF LEFT JOIN versions AS device
        ON reading.record_key = device.record_key AND reading.record_ts >= device.record_ts
    WHERE NOT reading.is_tombstone
)
SELECT * EXCLUDE (device), if(match_status = 'matched', device.log_offset, NULL) AS version_offset,
       if(match_status = 'matched', device.firmware, NULL) AS firmware,
       if(match_status = 'matched', device.temperature_threshold, NULL) AS temperature_threshold
FROM joined
