-- monthly_wind_vector: reference SQL (DuckDB) over the landing tables, used by tests.
WITH typed AS (
  SELECT r.name, substr(r.datetime, 1, 7) AS month,
         CASE WHEN lower(regexp_replace(r.windspeed, '^\s+|\s+$', '', 'g')) IN ('nan', '+nan', '-nan') THEN CAST('NaN' AS DOUBLE) WHEN lower(regexp_replace(r.windspeed, '^\s+|\s+$', '', 'g')) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('inf' AS DOUBLE) WHEN lower(regexp_replace(r.windspeed, '^\s+|\s+$', '', 'g')) IN ('-inf', '-infinity') THEN CAST('-inf' AS DOUBLE) WHEN regexp_full_match(regexp_replace(r.windspeed, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[dDfF]?') THEN TRY_CAST(regexp_replace(regexp_replace(r.windspeed, '^\s+|\s+$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END AS s,
         CASE WHEN lower(regexp_replace(r.winddir, '^\s+|\s+$', '', 'g')) IN ('nan', '+nan', '-nan') THEN CAST('NaN' AS DOUBLE) WHEN lower(regexp_replace(r.winddir, '^\s+|\s+$', '', 'g')) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('inf' AS DOUBLE) WHEN lower(regexp_replace(r.winddir, '^\s+|\s+$', '', 'g')) IN ('-inf', '-infinity') THEN CAST('-inf' AS DOUBLE) WHEN regexp_full_match(regexp_replace(r.winddir, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[dDfF]?') THEN TRY_CAST(regexp_replace(regexp_replace(r.winddir, '^\s+|\s+$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END AS d
  FROM readings r
),
m AS (
  SELECT name, month, count(*) AS lines, avg(s) AS mean_speed, avg(s * sin(radians(d))) AS e, avg(s * cos(radians(d))) AS n
  FROM typed WHERE isfinite(s) AND s >= 0 AND d BETWEEN 0 AND 360 GROUP BY 1, 2
)
SELECT name, month, lines, mean_speed, least(sqrt(e * e + n * n), mean_speed) AS vector_speed,
       CASE WHEN sqrt(e * e + n * n) >= 1e-9 THEN (degrees(atan2(e, n)) + 360) % 360 END AS vector_direction,
       CASE WHEN mean_speed > 0 THEN least(sqrt(e * e + n * n), mean_speed) / mean_speed END AS steadiness
FROM m
