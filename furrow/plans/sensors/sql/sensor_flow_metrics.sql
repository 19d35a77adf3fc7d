SELECT count(*) AS records_in,
       count(*) FILTER (temperature IS NULL AND humidity IS NULL AND soil_fertility IS NULL) AS empty_records,
       count(*) FILTER (isnan(temperature) OR isnan(humidity) OR isnan(soil_fertility)) AS nan_records,
       count(*) FILTER (temperature > 35 AND NOT isnan(temperature)) AS heat_alerts,
       count(*) FILTER (humidity < 30) AS dry_alerts,
       heat_alerts + dry_alerts AS alerts_out,
       max(record_ts) AS latest_record_ts
FROM sensor_telemetry
