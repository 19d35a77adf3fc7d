WITH paired AS (
    SELECT *, lag(change) OVER (PARTITION BY record_key ORDER BY log_offset) AS prior
    FROM device_changes AS change
    WHERE record_key IS NOT NULL
), compared AS (
    SELECT *, prior.is_tombstone IS FALSE AS was_live,
           concat_ws(
               ',',
               if(device_id IS DISTINCT FROM prior.device_id, 'device_id', NULL),
               if(serial_no IS DISTINCT FROM prior.serial_no, 'serial_no', NULL),
               if(firmware IS DISTINCT FROM prior.firmware, 'firmware', NULL),
               if(model IS DISTINCT FROM prior.model, 'model', NULL),
               if(temperature_threshold IS DISTINCT FROM prior.temperature_threshold, 'temperature_threshold', NULL),
               if(latitude IS DISTINCT FROM prior.latitude, 'latitude', NULL),
               if(longitude IS DISTINCT FROM prior.longitude, 'longitude', NULL)
           ) AS differences
    FROM paired
)
SELECT log_offset, record_key,
       CASE WHEN is_tombstone THEN if(was_live, 'delete', 'none')
            WHEN NOT was_live THEN 'insert'
            ELSE if(differences = '', 'none', 'update') END AS change_kind,
       if(change_kind = 'update', differences, NULL) AS changed_fields,
       if(was_live, prior.temperature_threshold, NULL) AS old_threshold,
       if(is_tombstone, NULL, temperature_threshold) AS new_threshold
FROM compared
