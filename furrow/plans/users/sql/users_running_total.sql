SELECT log_partition, log_offset, userid, registertime,
       row_number() OVER (PARTITION BY userid ORDER BY log_offset, log_partition) AS total_registrations
FROM user_registrations
WHERE userid IS NOT NULL
