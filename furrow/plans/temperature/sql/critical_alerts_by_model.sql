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
SELECT (record_ts AT TIME ZONE 'UTC')::DATE AS reading_date, model, firmware, count(*) AS readings,
       count(*) FILTER (excess BETWEEN 1 AND 4) AS warning_alerts, count(*) FILTER (excess >= 5) AS high_alerts,
       count(DISTINCT record_key) FILTER (excess > 0) AS alerting_devices,
       (warning_alerts + high_alerts) / readings AS alert_rate
FROM judged
GROUP BY reading_date, model, firmware
