WITH versions AS (
    SELECT *
    FROM device_changes
    QUALIFY row_number() OVER (PARTITION BY record_key, record_ts ORDER BY log_offset DESC) = 1
)
SELECT record_key, record_ts AS valid_from,
       lead(record_ts) OVER (PARTITION BY record_key ORDER BY record_ts) AS valid_to, valid_to IS NULL AS is_current,
       log_offset, serial_no, firmware, model, temperature_threshold
FROM versions
WHERE record_key IS NOT NULL
QUALIFY NOT is_tombstone
