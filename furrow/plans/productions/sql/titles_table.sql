SELECT title_id, title, record_ts AS updated_at
FROM title_changes
WHERE title_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY title_id ORDER BY log_offset DESC, log_partition DESC) = 1 AND NOT is_tombstone
