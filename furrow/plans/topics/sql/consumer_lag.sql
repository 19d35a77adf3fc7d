WITH commits AS (
    SELECT *
    FROM consumer_offsets
    QUALIFY row_number() OVER (
        PARTITION BY consumer_group, topic, log_partition ORDER BY committed_at DESC, next_offset DESC NULLS LAST
    ) = 1
)
SELECT consumer_group, topic, log_partition, next_offset, max(log_offset) AS last_offset,
       count(log_offset) FILTER (next_offset IS NULL OR log_offset >= next_offset) AS lag_records,
       min(record_ts) FILTER (next_offset IS NULL OR log_offset >= next_offset) AS oldest_unread
FROM commits LEFT JOIN topic_records USING (topic, log_partition)
GROUP BY ALL
