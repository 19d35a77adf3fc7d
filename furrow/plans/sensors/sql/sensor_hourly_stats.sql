SELECT sensor_id, time_bucket(INTERVAL 1 HOUR, measured_at) AS hour_start, count(*) AS readings,
       min(temperature) FILTER (temperature BETWEEN -100 AND 100) AS min_temperature,
       max(temperature) FILTER (temperature BETWEEN -100 AND 100) AS max_temperature,
       avg(temperature) FILTER (temperature BETWEEN -100 AND 100) AS mean_temperature,
       avg(humidity) FILTER (humidity BETWEEN -100 AND 100) AS mean_humidity,
       avg(soil_fertility) FILTER (soil_fertility BETWEEN -100 AND 100) AS mean_soil_fertility
FROM sensor_telemetry
WHERE sensor_id IS NOT NULL AND measured_at IS NOT NULL
GROUP BY ALL
