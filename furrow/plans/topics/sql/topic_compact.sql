SELECT topic, log_partition, log_offset, record_ts,
       lower(hex(record_key)) AS key_hex, lower(hex(record_value)) AS value_hex
FROM topic_records
WHERE record_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY topic, log_partition, record_key ORDER BY log_offset DESC) = 1
