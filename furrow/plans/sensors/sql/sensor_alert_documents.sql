WITH alerts AS (
    SELECT *, 'HIGH_TEMPERATURE' AS alert_type, 'Temperature exceeded 35ºC' AS details
    FROM sensor_telemetry
    WHERE temperature > 35 AND NOT isnan(temperature)
    UNION ALL
    SELECT *, 'LOW_HUMIDITY', 'Humidity dropped below 30%'
    FROM sensor_telemetry
    WHERE humidity < 30
)
SELECT concat_ws(':', log_partition, log_offset, alert_type) AS doc_id, sensor_id, alert_type,
       time_bucket(INTERVAL 1 MILLISECOND, measured_at) AS alert_ts, details
FROM alerts
