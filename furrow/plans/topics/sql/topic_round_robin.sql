SELECT log_partition, log_offset, sensor_id, (turn % 3)::INTEGER AS new_partition, turn // 3 AS new_offset
FROM (SELECT *, row_number() OVER (ORDER BY record_ts, log_partition, log_offset) - 1 AS turn FROM sensor_telemetry)
