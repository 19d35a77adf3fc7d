WITH timed AS (
    SELECT *, time_bucket(INTERVAL 1 MINUTE, record_ts) AS window_start, window_start + INTERVAL 1 MINUTE AS window_end,
           max(record_ts) OVER earlier AS stream_time
    FROM temperature_telemetry
    WHERE NOT is_tombstone AND record_key IS NOT NULL AND temperature IS NOT NULL
    WINDOW earlier AS (PARTITION BY log_partition ORDER BY log_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT log_partition, log_offset, record_key, record_ts, window_end, stream_time,
       (epoch_us(stream_time) - epoch_us(window_end)) // 1000 AS late_by_ms
FROM timed
WHERE stream_time >= window_end
