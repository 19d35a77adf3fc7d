SELECT hot.log_partition, hot.log_offset, hot.sensor_id, hot.measured_at,
       count(*) AS dry_alerts, min(dry.measured_at) AS first_dry_at
FROM sensor_telemetry AS hot
JOIN sensor_telemetry AS dry
  ON dry.sensor_id = hot.sensor_id
 AND dry.measured_at BETWEEN hot.measured_at - INTERVAL 30 MINUTE AND hot.measured_at
WHERE hot.temperature > 35 AND NOT isnan(hot.temperature) AND dry.humidity < 30
GROUP BY ALL
