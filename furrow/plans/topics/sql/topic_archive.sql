SELECT topic, (record_ts AT TIME ZONE 'UTC')::DATE AS record_date, log_partition,
       count(*) AS records, count(*) FILTER (record_value IS NULL) AS tombstones,
       min(log_offset) AS first_offset, max(log_offset) AS last_offset,
       coalesce(sum(octet_length(record_value)), 0)::BIGINT AS value_bytes
FROM topic_records
GROUP BY ALL
