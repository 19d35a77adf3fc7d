SELECT (row_number() OVER (ORDER BY registertime DESC, log_partition, log_offset))::INTEGER AS place,
       log_partition, log_offset, registertime, userid, regionid, gender,
       CASE WHEN registertime BETWEEN -62135596800000 AND 253402300799999
            THEN make_timestamptz(registertime * 1000) END AS registered_at
FROM user_registrations
WHERE registertime IS NOT NULL
QUALIFY place <= 10
