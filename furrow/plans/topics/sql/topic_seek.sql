WITH commits AS (
    SELECT *
    FROM consumer_offsets
    QUALIFY row_number() OVER (
        PARTITION BY consumer_group, topic, log_partition ORDER BY committed_at DESC, next_offset DESC NULLS LAST
    ) = 1
)
SELECT topic, log_partition, log_offset, record_ts, next_offset AS start_offset
FROM topic_records LEFT JOIN (FROM commits WHERE consumer_group = 'dashboard') USING (topic, log_partition)
WHERE next_offset IS NULL OR log_offset >= next_offset
