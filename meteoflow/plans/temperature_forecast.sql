-- temperature_forecast: reference SQL (DuckDB) over the landing tables, used by tests.
WITH typed AS (
  SELECT r.upload_id, u.station_id, r.name, r.datetime,
         CASE WHEN lower(regexp_replace(r.temp, '^\s+|\s+$', '', 'g')) IN ('nan', '+nan', '-nan') THEN CAST('NaN' AS DOUBLE) WHEN lower(regexp_replace(r.temp, '^\s+|\s+$', '', 'g')) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('inf' AS DOUBLE) WHEN lower(regexp_replace(r.temp, '^\s+|\s+$', '', 'g')) IN ('-inf', '-infinity') THEN CAST('-inf' AS DOUBLE) WHEN regexp_full_match(regexp_replace(r.temp, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[dDfF]?') THEN TRY_CAST(regexp_replace(regexp_replace(r.temp, '^\s+|\s+$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END AS temp,
         CASE WHEN lower(regexp_replace(r.humidity, '^\s+|\s+$', '', 'g')) IN ('nan', '+nan', '-nan') THEN CAST('NaN' AS DOUBLE) WHEN lower(regexp_replace(r.humidity, '^\s+|\s+$', '', 'g')) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('inf' AS DOUBLE) WHEN lower(regexp_replace(r.humidity, '^\s+|\s+$', '', 'g')) IN ('-inf', '-infinity') THEN CAST('-inf' AS DOUBLE) WHEN regexp_full_match(regexp_replace(r.humidity, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[dDfF]?') THEN TRY_CAST(regexp_replace(regexp_replace(r.humidity, '^\s+|\s+$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END AS humidity,
         CASE WHEN lower(regexp_replace(r.windspeed, '^\s+|\s+$', '', 'g')) IN ('nan', '+nan', '-nan') THEN CAST('NaN' AS DOUBLE) WHEN lower(regexp_replace(r.windspeed, '^\s+|\s+$', '', 'g')) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('inf' AS DOUBLE) WHEN lower(regexp_replace(r.windspeed, '^\s+|\s+$', '', 'g')) IN ('-inf', '-infinity') THEN CAST('-inf' AS DOUBLE) WHEN regexp_full_match(regexp_replace(r.windspeed, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[dDfF]?') THEN TRY_CAST(regexp_replace(regexp_replace(r.windspeed, '^\s+|\s+$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END AS windspeed,
         r.received_at
  FROM readings r LEFT JOIN uploads u ON u.upload_id = r.upload_id
  WHERE r.received_at < TIMESTAMPTZ '2022-12-05 00:00:00+00'
),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY station_id, datetime
    ORDER BY received_at DESC, upload_id DESC,
             temp DESC NULLS LAST, humidity DESC NULLS LAST, windspeed DESC NULLS LAST, name DESC NULLS LAST
  ) AS rn
  FROM typed WHERE station_id IS NOT NULL AND datetime IS NOT NULL
),
cur AS (SELECT station_id, datetime, name, temp, humidity, windspeed, upload_id, received_at FROM ranked WHERE rn = 1),
dated AS (
  SELECT station_id, TRY_CAST(substr(datetime, 1, 10) AS DATE) AS day, substr(datetime, 1, 7) AS month, temp
  FROM cur
  WHERE regexp_matches(datetime, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(substr(datetime, 1, 10) AS DATE) IS NOT NULL
    AND isfinite(temp) AND temp <> -999
),
days AS (SELECT station_id, day, avg(temp) AS temp FROM dated GROUP BY 1, 2),
known AS (
  SELECT *, sin(dayofyear(day) * 2 * pi() / 365.25) AS s, cos(dayofyear(day) * 2 * pi() / 365.25) AS c
  FROM days WHERE day < DATE '2022-12-05'
),
fitted AS (
  SELECT station_id, avg(temp) AS mean_temp, avg(s) AS mean_s, avg(c) AS mean_c,
         var_pop(s) + 3.0 / count(*) AS var_s, var_pop(c) + 3.0 / count(*) AS var_c,
         covar_pop(s, temp) AS with_s, covar_pop(c, temp) AS with_c, covar_pop(s, c) AS both_sc, arg_max(temp, day) AS latest
  FROM known GROUP BY 1
),
slopes AS (
  SELECT *, (with_s * var_c - with_c * both_sc) / (var_s * var_c - both_sc * both_sc) AS slope_s,
         (with_c * var_s - with_s * both_sc) / (var_s * var_c - both_sc * both_sc) AS slope_c
  FROM fitted
),
coming AS (SELECT CAST(DATE '2022-12-05' + CAST(k AS INTEGER) AS DATE) AS day FROM range(28) AS r(k)),
expected AS (
  SELECT station_id, day, latest,
         mean_temp + slope_s * (sin(dayofyear(day) * 2 * pi() / 365.25) - mean_s)
                   + slope_c * (cos(dayofyear(day) * 2 * pi() / 365.25) - mean_c) AS forecast
  FROM slopes CROSS JOIN coming
)
SELECT station_id, day, CASE WHEN isfinite(forecast) THEN forecast ELSE latest END AS forecast FROM expected
