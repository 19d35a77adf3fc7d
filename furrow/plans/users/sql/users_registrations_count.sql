SELECT userid, count(*) AS registrations
FROM user_registrations
WHERE userid IS NOT NULL
GROUP BY userid
