WITH RECURSIVE holdings AS (
    SELECT DISTINCT record_key, nullif(serial_no, '') AS serial_no
    FROM device_changes
    WHERE NOT is_tombstone AND record_key IS NOT NULL
), reached AS (
    SELECT record_key, record_key AS other_key FROM holdings
    UNION
    SELECT reached.record_key, partner.record_key
    FROM reached
    JOIN holdings AS own ON own.record_key = reached.other_key
    JOIN holdings AS partner USING (serial_no)
)
SELECT reached.record_key, min(other_key) AS group_key,
       count(DISTINCT other_key) AS group_devices, count(DISTINCT serial_no) AS group_serials
FROM reached JOIN holdings ON holdings.record_key = reached.other_key
GROUP BY ALL
