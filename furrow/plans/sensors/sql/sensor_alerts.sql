SELECT log_partition, log_offset, sensor_id, 'HIGH_TEMPERATURE' AS alert_type, measured_at,
       'Temperature exceeded 35ºC' AS details
FROM sensor_telemetry
WHERE temperature > 35 AND NOT isnan(temperature)
UNION ALL
SELECT log_partition, log_offset, sensor_id, 'LOW_HUMIDITY', measured_at, 'Humidity dropped below 30%'
FROM sensor_telemetry
WHERE humidity < 30
