-- chart_series: reference SQL (DuckDB) over the landing tables, used by tests.
WITH obs AS (
  SELECT name, datetime,
         CASE WHEN lower(regexp_replace(temp, '^\s+|\s+$', '', 'g')) IN ('nan', '+nan', '-nan') THEN CAST('NaN' AS DOUBLE) WHEN lower(regexp_replace(temp, '^\s+|\s+$', '', 'g')) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('inf' AS DOUBLE) WHEN lower(regexp_replace(temp, '^\s+|\s+$', '', 'g')) IN ('-inf', '-infinity') THEN CAST('-inf' AS DOUBLE) WHEN regexp_full_match(regexp_replace(temp, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[dDfF]?') THEN TRY_CAST(regexp_replace(regexp_replace(temp, '^\s+|\s+$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END AS temp,
         CASE WHEN lower(regexp_replace(humidity, '^\s+|\s+$', '', 'g')) IN ('nan', '+nan', '-nan') THEN CAST('NaN' AS DOUBLE) WHEN lower(regexp_replace(humidity, '^\s+|\s+$', '', 'g')) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('inf' AS DOUBLE) WHEN lower(regexp_replace(humidity, '^\s+|\s+$', '', 'g')) IN ('-inf', '-infinity') THEN CAST('-inf' AS DOUBLE) WHEN regexp_full_match(regexp_replace(humidity, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[dDfF]?') THEN TRY_CAST(regexp_replace(regexp_replace(humidity, '^\s+|\s+$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END AS humidity,
         CASE WHEN lower(regexp_replace(windspeed, '^\s+|\s+$', '', 'g')) IN ('nan', '+nan', '-nan') THEN CAST('NaN' AS DOUBLE) WHEN lower(regexp_replace(windspeed, '^\s+|\s+$', '', 'g')) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('inf' AS DOUBLE) WHEN lower(regexp_replace(windspeed, '^\s+|\s+$', '', 'g')) IN ('-inf', '-infinity') THEN CAST('-inf' AS DOUBLE) WHEN regexp_full_match(regexp_replace(windspeed, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[dDfF]?') THEN TRY_CAST(regexp_replace(regexp_replace(windspeed, '^\s+|\s+$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END AS windspeed
  FROM readings
),
pair AS (
  SELECT l.name AS left_name, r.name AS right_name
  FROM (SELECT * FROM station_pairs ORDER BY pair_id LIMIT 1) p
  JOIN stations l ON l.station_id = p.left_station_id
  JOIN stations r ON r.station_id = p.right_station_id
),
stats AS (
  SELECT name, substr(datetime, 1, 7) AS month,
         count(*) AS lines, count(temp) AS temp_count, count(humidity) AS humidity_count,
         count(windspeed) AS windspeed_count,
         avg(temp) AS avg_temp, avg(humidity) AS avg_humidity, avg(windspeed) AS wind_avg,
         CASE WHEN avg(windspeed) < 0 THEN CAST('NaN' AS DOUBLE) ELSE sqrt(avg(windspeed)) END AS wind_sqrt_avg,
         min(temp) AS temp_min, max(temp) AS temp_max
  FROM obs GROUP BY 1, 2
)
SELECT month, substr(month, 3) AS label,
       max(CASE WHEN name = (SELECT left_name FROM pair) THEN avg_temp END) AS left_avg_temp,
       max(CASE WHEN name = (SELECT left_name FROM pair) THEN wind_avg END) AS left_wind_avg,
       max(CASE WHEN name = (SELECT left_name FROM pair) THEN wind_sqrt_avg END) AS left_wind_sqrt_avg,
       max(CASE WHEN name = (SELECT left_name FROM pair) THEN temp_min END) AS left_temp_min,
       max(CASE WHEN name = (SELECT left_name FROM pair) THEN temp_max END) AS left_temp_max,
       max(CASE WHEN name = (SELECT right_name FROM pair) THEN avg_temp END) AS right_avg_temp,
       max(CASE WHEN name = (SELECT right_name FROM pair) THEN wind_avg END) AS right_wind_avg,
       max(CASE WHEN name = (SELECT right_name FROM pair) THEN wind_sqrt_avg END) AS right_wind_sqrt_avg,
       max(CASE WHEN name = (SELECT right_name FROM pair) THEN temp_min END) AS right_temp_min,
       max(CASE WHEN name = (SELECT right_name FROM pair) THEN temp_max END) AS right_temp_max
FROM stats
WHERE month IS NOT NULL AND name IN ((SELECT left_name FROM pair), (SELECT right_name FROM pair))
GROUP BY month ORDER BY month
