WITH judged AS (
    SELECT *, 'HIGH_TEMPERATURE' AS alert_type, temperature AS measure, temperature > 35 AS fires FROM sensor_telemetry
    UNION ALL
    SELECT *, 'LOW_HUMIDITY', humidity, humidity < 30 FROM sensor_telemetry
), runs AS (
    SELECT *, count(*) FILTER (NOT fires) OVER in_order AS calm_so_far, lead(measured_at) OVER in_order AS next_at,
           row_number() OVER in_order AS place
    FROM judged
    WHERE sensor_id IS NOT NULL AND measured_at IS NOT NULL AND NOT isnan(measure)
    WINDOW in_order AS (PARTITION BY sensor_id, alert_type ORDER BY measured_at, log_partition, log_offset)
)
SELECT sensor_id, alert_type, row_number() OVER (PARTITION BY sensor_id, alert_type ORDER BY calm_so_far) AS episode_no,
       min(measured_at) AS started_at, max(measured_at) AS last_alert_at, last(next_at ORDER BY place) AS cleared_at,
       count(*) AS alerts, if(alert_type = 'HIGH_TEMPERATURE', max(measure), min(measure)) AS worst_value
FROM runs
WHERE fires
GROUP BY sensor_id, alert_type, calm_so_far
