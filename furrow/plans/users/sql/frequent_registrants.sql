SELECT regionid, userid, count(*) AS registrations, max(record_ts) AS last_seen
FROM user_registrations
WHERE regionid IS NOT NULL AND userid IS NOT NULL
GROUP BY ALL
HAVING count(*) >= 10
