WITH earlier AS (
    SELECT *
    FROM device_changes
    WHERE record_key IS NOT NULL AND record_ts <= TIMESTAMPTZ '2026-07-08 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY record_key ORDER BY record_ts DESC, log_offset DESC) = 1
        AND NOT is_tombstone
), later AS (
    SELECT *
    FROM device_changes
    WHERE record_key IS NOT NULL AND record_ts <= TIMESTAMPTZ '2026-07-11 00:00:00+00'
    QUALIFY row_number() OVER (PARTITION BY record_key ORDER BY record_ts DESC, log_offset DESC) = 1
        AND NOT is_tombstone
)
SELECT record_key,
       CASE WHEN earlier.log_offset IS NULL THEN 'added'
            WHEN later.log_offset IS NULL THEN 'removed'
            ELSE 'changed' END AS change_kind,
       earlier.firmware AS old_firmware, later.firmware AS new_firmware,
       earlier.temperature_threshold AS old_threshold, later.temperature_threshold AS new_threshold
FROM earlier FULL JOIN later USING (record_key)
WHERE change_kind <> 'changed'
   OR old_firmware IS DISTINCT FROM new_firmware OR old_threshold IS DISTINCT FROM new_threshold
