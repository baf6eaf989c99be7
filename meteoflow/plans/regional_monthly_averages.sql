-- regional_monthly_averages: reference SQL (DuckDB) over the landing tables, used by tests.
WITH lines AS (
  SELECT s.region_code, u.station_id, substr(r.datetime, 1, 7) AS month,
         CASE WHEN lower(regexp_replace(r.temp, '^\s+|\s+$', '', 'g')) IN ('nan', '+nan', '-nan') THEN CAST('NaN' AS DOUBLE) WHEN lower(regexp_replace(r.temp, '^\s+|\s+$', '', 'g')) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('inf' AS DOUBLE) WHEN lower(regexp_replace(r.temp, '^\s+|\s+$', '', 'g')) IN ('-inf', '-infinity') THEN CAST('-inf' AS DOUBLE) WHEN regexp_full_match(regexp_replace(r.temp, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[dDfF]?') THEN TRY_CAST(regexp_replace(regexp_replace(r.temp, '^\s+|\s+$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END AS temp,
         CASE WHEN lower(regexp_replace(r.humidity, '^\s+|\s+$', '', 'g')) IN ('nan', '+nan', '-nan') THEN CAST('NaN' AS DOUBLE) WHEN lower(regexp_replace(r.humidity, '^\s+|\s+$', '', 'g')) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('inf' AS DOUBLE) WHEN lower(regexp_replace(r.humidity, '^\s+|\s+$', '', 'g')) IN ('-inf', '-infinity') THEN CAST('-inf' AS DOUBLE) WHEN regexp_full_match(regexp_replace(r.humidity, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[dDfF]?') THEN TRY_CAST(regexp_replace(regexp_replace(r.humidity, '^\s+|\s+$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END AS humidity
  FROM readings r
  LEFT JOIN uploads u ON u.upload_id = r.upload_id
  LEFT JOIN stations s ON s.station_id = u.station_id
)
SELECT region_code, month, count(*) AS lines, count(DISTINCT station_id) AS stations,
       avg(temp) AS avg_temp, avg(humidity) AS avg_humidity
FROM lines GROUP BY 1, 2
