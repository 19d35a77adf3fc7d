SELECT topic, log_partition, log_offset, epoch_ms(time_bucket(INTERVAL 1 MILLISECOND, record_ts)) AS record_ms,
       try(decode(record_key)) AS key_text,
       CASE WHEN record_value IS NULL THEN 'tombstone'
            WHEN octet_length(record_value) >= 5 AND starts_with(hex(record_value), '00') THEN 'framed'
            WHEN try(decode(record_value)) IS NOT NULL THEN 'text'
            ELSE 'binary' END AS value_format,
       if(value_format = 'text', try(decode(record_value)), lower(hex(record_value))) AS value_text,
       octet_length(record_value)::INTEGER AS value_bytes, coalesce(len(headers), 0)::INTEGER AS header_count
FROM topic_records
