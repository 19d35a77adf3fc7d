WITH marked AS (
    SELECT *, record_ts > lag(record_ts) OVER (PARTITION BY userid ORDER BY record_ts) + INTERVAL 5 MINUTE AS opens
    FROM user_registrations
    WHERE userid IS NOT NULL
), numbered AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY userid ORDER BY record_ts) AS session_no FROM marked
)
SELECT userid, min(record_ts) AS session_start, max(record_ts) AS session_last,
       count(*) AS registrations, count(DISTINCT regionid) AS regions
FROM numbered
GROUP BY userid, session_no
