SELECT log_partition, log_offset, userid,
       CASE WHEN registertime BETWEEN -62135596800000 AND 253402300799999
            THEN make_timestamptz(registertime * 1000) END AS registered_at
FROM user_registrations
WHERE userid = 'User_9'
