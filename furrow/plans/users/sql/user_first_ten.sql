SELECT (row_number() OVER (ORDER BY log_offset, log_partition))::INTEGER AS place,
       log_partition, log_offset, registertime, userid, regionid, gender
FROM user_registrations
WHERE userid = 'User_9'
QUALIFY place <= 10
