WITH register AS (
    SELECT *
    FROM device_changes
    WHERE record_key IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY record_key ORDER BY log_offset DESC) = 1 AND NOT is_tombstone
)
SELECT model, firmware, count(*) AS devices, avg(temperature_threshold) AS mean_threshold
FROM register
WHERE model IS NOT NULL AND firmware IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 2
