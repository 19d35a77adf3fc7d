WITH versions AS (
    SELECT *
    FROM device_changes
    QUALIFY row_number() OVER (PARTITION BY record_key, record_ts ORDER BY log_offset DESC) = 1
), judged AS (
    SELECT reading.*, device.model, device.firmware, device.temperature_threshold,
           reading.temperature::BIGINT - device.temperature_threshold AS excess
    FROM temperature_telemetry AS reading
    ASOF JOIN versions AS device ON reading.record_key = device.record_key AND reading.record_ts >= device.record_ts
    WHERE NOT reading.is_tombstone AND NOT device.is_tombstone AND excess IS NOT NULL
)
SELECT log_partition, log_offset, record_key, device_id, temperature, temperature_threshold, excess,
       if(excess >= 5, 'HIGH', 'WARNING') AS alert_level
FROM judged
WHERE excess > 0
