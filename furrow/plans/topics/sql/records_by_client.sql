WITH attributed AS (
    SELECT *, list_filter(headers, lambda entry: entry.header_key = 'client')[-1].header_value AS client_bytes
    FROM topic_records
)
SELECT topic, try(decode(client_bytes)) AS client, count(*) AS records,
       coalesce(sum(octet_length(record_value)), 0)::BIGINT AS value_bytes,
       min(record_ts) AS first_seen, max(record_ts) AS last_seen
FROM attributed
GROUP BY ALL
