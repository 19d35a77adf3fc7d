WITH used AS (
    SELECT *, temperature::DOUBLE AS degrees, hour(measured_at AT TIME ZONE 'UTC') // 6 AS block,
           measured_at < TIMESTAMPTZ '2026-07-11 00:00:00+00' AS is_training
    FROM sensor_telemetry
    WHERE sensor_id IS NOT NULL AND isfinite(temperature)
      AND abs(epoch_us(measured_at) - epoch_us(record_ts)) <= 86400000000
), medians AS (
    SELECT sensor_id, block, median(degrees) AS usual_temperature
    FROM used
    WHERE is_training
    GROUP BY ALL
    HAVING count(*) >= 5
), baselines AS (
    SELECT sensor_id, block, usual_temperature, greatest(median(abs(degrees - usual_temperature)), 0.5) AS spread
    FROM used JOIN medians USING (sensor_id, block)
    WHERE is_training
    GROUP BY ALL
)
SELECT log_partition, log_offset, sensor_id, measured_at, temperature, usual_temperature, spread
FROM used JOIN baselines USING (sensor_id, block)
WHERE NOT is_training AND abs(degrees - usual_temperature) > 6 * spread
