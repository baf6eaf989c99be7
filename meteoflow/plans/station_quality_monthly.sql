-- station_quality_monthly: reference SQL (DuckDB) over the landing tables, used by tests.
WITH lines AS (
  SELECT u.station_id, substr(r.datetime, 1, 7) AS month,
         (r.name IS NULL OR r.name <> s.name) AS bad_name,
         (r.datetime IS NULL OR NOT coalesce((regexp_full_match(r.datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2}(T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?') AND try_strptime(substr(r.datetime, 1, 10), '%Y-%m-%d') IS NOT NULL), false)) AS bad_datetime,
         (r.temp IS NOT NULL AND (CASE WHEN lower(regexp_replace(r.temp, '^\s+|\s+$', '', 'g')) IN ('nan', '+nan', '-nan') THEN CAST('NaN' AS DOUBLE) WHEN lower(regexp_replace(r.temp, '^\s+|\s+$', '', 'g')) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('inf' AS DOUBLE) WHEN lower(regexp_replace(r.temp, '^\s+|\s+$', '', 'g')) IN ('-inf', '-infinity') THEN CAST('-inf' AS DOUBLE) WHEN regexp_full_match(regexp_replace(r.temp, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[dDfF]?') THEN TRY_CAST(regexp_replace(regexp_replace(r.temp, '^\s+|\s+$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END) IS NULL) AS bad_temp,
         (r.humidity IS NOT NULL AND (CASE WHEN lower(regexp_replace(r.humidity, '^\s+|\s+$', '', 'g')) IN ('nan', '+nan', '-nan') THEN CAST('NaN' AS DOUBLE) WHEN lower(regexp_replace(r.humidity, '^\s+|\s+$', '', 'g')) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('inf' AS DOUBLE) WHEN lower(regexp_replace(r.humidity, '^\s+|\s+$', '', 'g')) IN ('-inf', '-infinity') THEN CAST('-inf' AS DOUBLE) WHEN regexp_full_match(regexp_replace(r.humidity, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[dDfF]?') THEN TRY_CAST(regexp_replace(regexp_replace(r.humidity, '^\s+|\s+$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END) IS NULL) AS bad_humidity,
         (r.windspeed IS NOT NULL AND (CASE WHEN lower(regexp_replace(r.windspeed, '^\s+|\s+$', '', 'g')) IN ('nan', '+nan', '-nan') THEN CAST('NaN' AS DOUBLE) WHEN lower(regexp_replace(r.windspeed, '^\s+|\s+$', '', 'g')) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('inf' AS DOUBLE) WHEN lower(regexp_replace(r.windspeed, '^\s+|\s+$', '', 'g')) IN ('-inf', '-infinity') THEN CAST('-inf' AS DOUBLE) WHEN regexp_full_match(regexp_replace(r.windspeed, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[dDfF]?') THEN TRY_CAST(regexp_replace(regexp_replace(r.windspeed, '^\s+|\s+$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END) IS NULL) AS bad_windspeed
  FROM readings r
  JOIN uploads u ON u.upload_id = r.upload_id
  JOIN stations s ON s.station_id = u.station_id
)
SELECT station_id, month, count(*) AS lines,
       count(*) FILTER (WHERE bad_name OR bad_datetime OR bad_temp OR bad_humidity OR bad_windspeed) AS failing_lines,
       count(*) FILTER (WHERE bad_name) AS bad_name,
       count(*) FILTER (WHERE bad_datetime) AS bad_datetime,
       count(*) FILTER (WHERE bad_temp) AS bad_temp,
       count(*) FILTER (WHERE bad_humidity) AS bad_humidity,
       count(*) FILTER (WHERE bad_windspeed) AS bad_windspeed
FROM lines GROUP BY 1, 2
