SELECT userid, window_start, window_start + INTERVAL 1 MINUTE AS window_end, count(*) AS registrations
FROM (SELECT *, time_bucket(INTERVAL 1 MINUTE, record_ts) AS window_start FROM user_registrations)
WHERE userid IS NOT NULL
GROUP BY ALL
