SELECT sensor_id, record_ts AS silent_from,
       lead(record_ts) OVER (PARTITION BY sensor_id ORDER BY record_ts) AS resumed_at
FROM (SELECT DISTINCT sensor_id, record_ts FROM sensor_telemetry WHERE sensor_id IS NOT NULL)
QUALIFY coalesce(resumed_at, (SELECT max(record_ts) FROM sensor_telemetry)) > silent_from + INTERVAL 2 HOUR
