-- validate_uploads: reference SQL (DuckDB) over the landing tables, used by tests.
WITH per_line AS (
  SELECT r.*, s.name AS station_name
  FROM readings r
  LEFT JOIN uploads u ON u.upload_id = r.upload_id
  LEFT JOIN stations s ON s.station_id = u.station_id
),
per_file AS (
  SELECT upload_id, count(*) AS lines,
         count(*) - count(DISTINCT (name, datetime, temp, humidity, windspeed, precip, winddir, conditions, remarks, upload_id, received_at)) AS repeated_lines,
         sum(CASE WHEN name IS NULL OR name <> station_name THEN 1 ELSE 0 END) AS bad_name,
         sum(CASE WHEN (datetime IS NULL OR NOT coalesce((regexp_full_match(datetime, '[0-9]{4}-[0-9]{2}-[0-9]{2}(T([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?') AND try_strptime(substr(datetime, 1, 10), '%Y-%m-%d') IS NOT NULL), false)) THEN 1 ELSE 0 END) AS bad_datetime,
         sum(CASE WHEN (temp IS NOT NULL AND (CASE WHEN lower(regexp_replace(temp, '^\s+|\s+$', '', 'g')) IN ('nan', '+nan', '-nan') THEN CAST('NaN' AS DOUBLE) WHEN lower(regexp_replace(temp, '^\s+|\s+$', '', 'g')) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('inf' AS DOUBLE) WHEN lower(regexp_replace(temp, '^\s+|\s+$', '', 'g')) IN ('-inf', '-infinity') THEN CAST('-inf' AS DOUBLE) WHEN regexp_full_match(regexp_replace(temp, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[dDfF]?') THEN TRY_CAST(regexp_replace(regexp_replace(temp, '^\s+|\s+$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END) IS NULL) THEN 1 ELSE 0 END) AS bad_temp,
         sum(CASE WHEN (humidity IS NOT NULL AND (CASE WHEN lower(regexp_replace(humidity, '^\s+|\s+$', '', 'g')) IN ('nan', '+nan', '-nan') THEN CAST('NaN' AS DOUBLE) WHEN lower(regexp_replace(humidity, '^\s+|\s+$', '', 'g')) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('inf' AS DOUBLE) WHEN lower(regexp_replace(humidity, '^\s+|\s+$', '', 'g')) IN ('-inf', '-infinity') THEN CAST('-inf' AS DOUBLE) WHEN regexp_full_match(regexp_replace(humidity, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[dDfF]?') THEN TRY_CAST(regexp_replace(regexp_replace(humidity, '^\s+|\s+$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END) IS NULL) THEN 1 ELSE 0 END) AS bad_humidity,
         sum(CASE WHEN (windspeed IS NOT NULL AND (CASE WHEN lower(regexp_replace(windspeed, '^\s+|\s+$', '', 'g')) IN ('nan', '+nan', '-nan') THEN CAST('NaN' AS DOUBLE) WHEN lower(regexp_replace(windspeed, '^\s+|\s+$', '', 'g')) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('inf' AS DOUBLE) WHEN lower(regexp_replace(windspeed, '^\s+|\s+$', '', 'g')) IN ('-inf', '-infinity') THEN CAST('-inf' AS DOUBLE) WHEN regexp_full_match(regexp_replace(windspeed, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[dDfF]?') THEN TRY_CAST(regexp_replace(regexp_replace(windspeed, '^\s+|\s+$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END) IS NULL) THEN 1 ELSE 0 END) AS bad_windspeed
  FROM per_line GROUP BY upload_id
)
SELECT u.upload_id, u.station_id,
       coalesce(f.lines, 0) AS lines, coalesce(f.repeated_lines, 0) AS repeated_lines,
       u.claimed_rows,
       CASE WHEN u.claimed_rows IS NULL THEN NULL
            ELSE u.claimed_rows <> coalesce(f.lines, 0) - coalesce(f.repeated_lines, 0) END AS count_mismatch,
       CASE WHEN s.station_id IS NULL THEN NULL ELSE coalesce(f.bad_name, 0) END AS bad_name,
       coalesce(f.bad_datetime, 0) AS bad_datetime, coalesce(f.bad_temp, 0) AS bad_temp,
       coalesce(f.bad_humidity, 0) AS bad_humidity, coalesce(f.bad_windspeed, 0) AS bad_windspeed
FROM uploads u
LEFT JOIN stations s ON s.station_id = u.station_id
LEFT JOIN per_file f ON f.upload_id = u.upload_id
