WITH partitions AS (
    SELECT topic, log_partition, count(*) AS records, count(*) FILTER (record_value IS NULL) AS tombstones,
           coalesce(sum(octet_length(record_value)), 0)::BIGINT AS value_bytes,
           min(log_offset) AS first_offset, max(log_offset) AS last_offset
    FROM topic_records
    GROUP BY ALL
)
SELECT *, records / avg(records) OVER (PARTITION BY topic) AS load_factor
FROM partitions
