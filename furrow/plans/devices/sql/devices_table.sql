SELECT record_key, log_offset, device_id, serial_no, firmware, model, temperature_threshold, latitude, longitude
FROM device_changes
WHERE record_key IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY record_key ORDER BY log_offset DESC) = 1 AND NOT is_tombstone
