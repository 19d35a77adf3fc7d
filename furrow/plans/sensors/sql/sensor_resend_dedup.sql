SELECT sensor_id, measured_at, log_partition, log_offset, temperature, humidity, soil_fertility
FROM sensor_telemetry
WHERE sensor_id IS NOT NULL AND measured_at IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY sensor_id, measured_at ORDER BY log_offset, log_partition) = 1
