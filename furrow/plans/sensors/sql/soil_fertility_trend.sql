WITH points AS (
    SELECT sensor_id, measured_at, soil_fertility::DOUBLE AS fertility,
           (epoch_us(measured_at) - epoch_us(TIMESTAMPTZ '2026-07-06 00:00:00+00')) / 86400e6 AS days
    FROM sensor_telemetry
    WHERE sensor_id IS NOT NULL AND isfinite(soil_fertility) AND soil_fertility BETWEEN 0 AND 100
      AND abs(epoch_us(measured_at) - epoch_us(record_ts)) <= 86400000000
)
SELECT sensor_id, count(*) AS readings,
       if(min(fertility) = max(fertility), 0, regr_slope(fertility, days)) AS slope_per_day,
       avg(fertility) - slope_per_day * avg(days) AS level_at_start
FROM points
GROUP BY sensor_id
HAVING count(DISTINCT measured_at) >= 3
