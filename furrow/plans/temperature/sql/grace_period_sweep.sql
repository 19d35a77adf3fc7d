WITH timed AS (
    SELECT *, time_bucket(INTERVAL 1 MINUTE, record_ts) AS window_start, window_start + INTERVAL 1 MINUTE AS window_end,
           max(record_ts) OVER earlier AS stream_time
    FROM temperature_telemetry
    WHERE NOT is_tombstone AND record_key IS NOT NULL AND temperature IS NOT NULL
    WINDOW earlier AS (PARTITION BY log_partition ORDER BY log_offset ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
)
SELECT grace_seconds, count(record_key) AS dropped_readings,
       count(DISTINCT (record_key, window_end)) FILTER (record_key IS NOT NULL) AS affected_windows,
       dropped_readings / (SELECT greatest(count(*), 1) FROM timed) AS dropped_share
FROM (SELECT unnest([0, 10, 60, 300, 3600, 86400]) AS grace_seconds)
LEFT JOIN timed ON stream_time >= window_end + to_seconds(grace_seconds)
GROUP BY grace_seconds
