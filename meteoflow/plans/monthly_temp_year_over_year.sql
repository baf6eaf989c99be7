-- monthly_temp_year_over_year: reference SQL (DuckDB) over the landing tables, used by tests.
WITH obs AS (
  SELECT name, datetime,
         CASE WHEN lower(regexp_replace(temp, '^\s+|\s+$', '', 'g')) IN ('nan', '+nan', '-nan') THEN CAST('NaN' AS DOUBLE) WHEN lower(regexp_replace(temp, '^\s+|\s+$', '', 'g')) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('inf' AS DOUBLE) WHEN lower(regexp_replace(temp, '^\s+|\s+$', '', 'g')) IN ('-inf', '-infinity') THEN CAST('-inf' AS DOUBLE) WHEN regexp_full_match(regexp_replace(temp, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[dDfF]?') THEN TRY_CAST(regexp_replace(regexp_replace(temp, '^\s+|\s+$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END AS temp,
         CASE WHEN lower(regexp_replace(humidity, '^\s+|\s+$', '', 'g')) IN ('nan', '+nan', '-nan') THEN CAST('NaN' AS DOUBLE) WHEN lower(regexp_replace(humidity, '^\s+|\s+$', '', 'g')) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('inf' AS DOUBLE) WHEN lower(regexp_replace(humidity, '^\s+|\s+$', '', 'g')) IN ('-inf', '-infinity') THEN CAST('-inf' AS DOUBLE) WHEN regexp_full_match(regexp_replace(humidity, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[dDfF]?') THEN TRY_CAST(regexp_replace(regexp_replace(humidity, '^\s+|\s+$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END AS humidity,
         CASE WHEN lower(regexp_replace(windspeed, '^\s+|\s+$', '', 'g')) IN ('nan', '+nan', '-nan') THEN CAST('NaN' AS DOUBLE) WHEN lower(regexp_replace(windspeed, '^\s+|\s+$', '', 'g')) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('inf' AS DOUBLE) WHEN lower(regexp_replace(windspeed, '^\s+|\s+$', '', 'g')) IN ('-inf', '-infinity') THEN CAST('-inf' AS DOUBLE) WHEN regexp_full_match(regexp_replace(windspeed, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[dDfF]?') THEN TRY_CAST(regexp_replace(regexp_replace(windspeed, '^\s+|\s+$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END AS windspeed
  FROM readings
),
stats AS (
  SELECT name, substr(datetime, 1, 7) AS month,
         count(*) AS lines, count(temp) AS temp_count, count(humidity) AS humidity_count,
         count(windspeed) AS windspeed_count,
         avg(temp) AS avg_temp, avg(humidity) AS avg_humidity, avg(windspeed) AS wind_avg,
         CASE WHEN avg(windspeed) < 0 THEN CAST('NaN' AS DOUBLE) ELSE sqrt(avg(windspeed)) END AS wind_sqrt_avg,
         min(temp) AS temp_min, max(temp) AS temp_max
  FROM obs GROUP BY 1, 2
),
kept AS (
  SELECT name, substr(month, 1, 4) AS year, substr(month, 6, 2) AS month_of_year, avg_temp
  FROM stats WHERE regexp_full_match(month, '[0-9]{4}-(0[1-9]|1[0-2])') AND substr(month, 1, 4) IN ('2020', '2021', '2022')
)
SELECT name, month_of_year,
       max(CASE WHEN year = '2020' THEN avg_temp END) AS y2020,
       max(CASE WHEN year = '2021' THEN avg_temp END) AS y2021,
       max(CASE WHEN year = '2022' THEN avg_temp END) AS y2022
FROM kept GROUP BY 1, 2
