-- resend_corrections: reference SQL (DuckDB) over the landing tables, used by tests.
WITH typed AS (
  SELECT r.upload_id, u.station_id, r.name, r.datetime,
         CASE WHEN lower(regexp_replace(r.temp, '^\s+|\s+$', '', 'g')) IN ('nan', '+nan', '-nan') THEN CAST('NaN' AS DOUBLE) WHEN lower(regexp_replace(r.temp, '^\s+|\s+$', '', 'g')) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('inf' AS DOUBLE) WHEN lower(regexp_replace(r.temp, '^\s+|\s+$', '', 'g')) IN ('-inf', '-infinity') THEN CAST('-inf' AS DOUBLE) WHEN regexp_full_match(regexp_replace(r.temp, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[dDfF]?') THEN TRY_CAST(regexp_replace(regexp_replace(r.temp, '^\s+|\s+$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END AS temp,
         CASE WHEN lower(regexp_replace(r.humidity, '^\s+|\s+$', '', 'g')) IN ('nan', '+nan', '-nan') THEN CAST('NaN' AS DOUBLE) WHEN lower(regexp_replace(r.humidity, '^\s+|\s+$', '', 'g')) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('inf' AS DOUBLE) WHEN lower(regexp_replace(r.humidity, '^\s+|\s+$', '', 'g')) IN ('-inf', '-infinity') THEN CAST('-inf' AS DOUBLE) WHEN regexp_full_match(regexp_replace(r.humidity, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[dDfF]?') THEN TRY_CAST(regexp_replace(regexp_replace(r.humidity, '^\s+|\s+$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END AS humidity,
         CASE WHEN lower(regexp_replace(r.windspeed, '^\s+|\s+$', '', 'g')) IN ('nan', '+nan', '-nan') THEN CAST('NaN' AS DOUBLE) WHEN lower(regexp_replace(r.windspeed, '^\s+|\s+$', '', 'g')) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('inf' AS DOUBLE) WHEN lower(regexp_replace(r.windspeed, '^\s+|\s+$', '', 'g')) IN ('-inf', '-infinity') THEN CAST('-inf' AS DOUBLE) WHEN regexp_full_match(regexp_replace(r.windspeed, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[dDfF]?') THEN TRY_CAST(regexp_replace(regexp_replace(r.windspeed, '^\s+|\s+$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END AS windspeed,
         r.received_at
  FROM readings r LEFT JOIN uploads u ON u.upload_id = r.upload_id
),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY station_id, datetime, upload_id
    ORDER BY temp DESC NULLS LAST, humidity DESC NULLS LAST, windspeed DESC NULLS LAST, name DESC NULLS LAST
  ) AS rn
  FROM typed WHERE station_id IS NOT NULL AND datetime IS NOT NULL
),
versions AS (SELECT station_id, datetime, upload_id, received_at, temp FROM ranked WHERE rn = 1),
with_prev AS (
  SELECT *, lag(temp) OVER w AS prev_temp, lag(upload_id) OVER w IS NOT NULL AS has_prev
  FROM versions WINDOW w AS (PARTITION BY station_id, datetime ORDER BY received_at, upload_id)
),
resent AS (SELECT upload_id, station_id FROM uploads WHERE file_path LIKE '%.resend.csv'),
counts AS (
  SELECT upload_id, count(*) AS keys,
         count(*) FILTER (WHERE has_prev) AS compared,
         count(*) FILTER (WHERE has_prev AND temp IS NOT NULL AND prev_temp IS NOT NULL AND temp <> prev_temp) AS temp_changed,
         count(*) FILTER (WHERE has_prev AND temp IS NOT NULL AND prev_temp IS NULL) AS temp_filled
  FROM with_prev WHERE upload_id IN (SELECT upload_id FROM resent) GROUP BY upload_id
)
SELECT r.upload_id, r.station_id, coalesce(c.keys, 0) AS keys, coalesce(c.compared, 0) AS compared,
       coalesce(c.temp_changed, 0) AS temp_changed, coalesce(c.temp_filled, 0) AS temp_filled
FROM resent r LEFT JOIN counts c ON c.upload_id = r.upload_id
