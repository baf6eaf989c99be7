-- station_yearbook: reference SQL (DuckDB) over the landing tables, used by tests.
WITH typed AS (
  SELECT r.upload_id, u.station_id, r.name, r.datetime,
         CASE WHEN lower(regexp_replace(r.temp, '^\s+|\s+$', '', 'g')) IN ('nan', '+nan', '-nan') THEN CAST('NaN' AS DOUBLE) WHEN lower(regexp_replace(r.temp, '^\s+|\s+$', '', 'g')) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('inf' AS DOUBLE) WHEN lower(regexp_replace(r.temp, '^\s+|\s+$', '', 'g')) IN ('-inf', '-infinity') THEN CAST('-inf' AS DOUBLE) WHEN regexp_full_match(regexp_replace(r.temp, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[dDfF]?') THEN TRY_CAST(regexp_replace(regexp_replace(r.temp, '^\s+|\s+$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END AS temp,
         CASE WHEN lower(regexp_replace(r.humidity, '^\s+|\s+$', '', 'g')) IN ('nan', '+nan', '-nan') THEN CAST('NaN' AS DOUBLE) WHEN lower(regexp_replace(r.humidity, '^\s+|\s+$', '', 'g')) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('inf' AS DOUBLE) WHEN lower(regexp_replace(r.humidity, '^\s+|\s+$', '', 'g')) IN ('-inf', '-infinity') THEN CAST('-inf' AS DOUBLE) WHEN regexp_full_match(regexp_replace(r.humidity, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[dDfF]?') THEN TRY_CAST(regexp_replace(regexp_replace(r.humidity, '^\s+|\s+$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END AS humidity,
         CASE WHEN lower(regexp_replace(r.windspeed, '^\s+|\s+$', '', 'g')) IN ('nan', '+nan', '-nan') THEN CAST('NaN' AS DOUBLE) WHEN lower(regexp_replace(r.windspeed, '^\s+|\s+$', '', 'g')) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('inf' AS DOUBLE) WHEN lower(regexp_replace(r.windspeed, '^\s+|\s+$', '', 'g')) IN ('-inf', '-infinity') THEN CAST('-inf' AS DOUBLE) WHEN regexp_full_match(regexp_replace(r.windspeed, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[dDfF]?') THEN TRY_CAST(regexp_replace(regexp_replace(r.windspeed, '^\s+|\s+$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END AS windspeed,
         CASE WHEN lower(regexp_replace(r.precip, '^\s+|\s+$', '', 'g')) IN ('nan', '+nan', '-nan') THEN CAST('NaN' AS DOUBLE) WHEN lower(regexp_replace(r.precip, '^\s+|\s+$', '', 'g')) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('inf' AS DOUBLE) WHEN lower(regexp_replace(r.precip, '^\s+|\s+$', '', 'g')) IN ('-inf', '-infinity') THEN CAST('-inf' AS DOUBLE) WHEN regexp_full_match(regexp_replace(r.precip, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[dDfF]?') THEN TRY_CAST(regexp_replace(regexp_replace(r.precip, '^\s+|\s+$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END AS precip,
         r.received_at
  FROM readings r LEFT JOIN uploads u ON u.upload_id = r.upload_id
),
lines AS (
  SELECT *, CASE WHEN isfinite(precip) AND precip >= 0 THEN precip END AS usable FROM typed WHERE station_id IS NOT NULL AND datetime IS NOT NULL
),
ranked AS (
  SELECT *, row_number() OVER (
    PARTITION BY station_id, datetime
    ORDER BY received_at DESC, upload_id DESC,
             temp DESC NULLS LAST, humidity DESC NULLS LAST, windspeed DESC NULLS LAST, name DESC NULLS LAST,
             usable DESC NULLS LAST
  ) AS rn
  FROM lines
),
cur AS (SELECT station_id, datetime, temp, usable FROM ranked WHERE rn = 1),
dated AS (
  SELECT station_id, TRY_CAST(substr(datetime, 1, 10) AS DATE) AS day, CASE WHEN isfinite(temp) AND temp <> -999 THEN temp END AS temp, usable
  FROM cur WHERE regexp_matches(datetime, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') AND TRY_CAST(substr(datetime, 1, 10) AS DATE) IS NOT NULL
),
days AS (SELECT station_id, year(day) AS year, day, min(temp) AS lo, max(temp) AS hi, sum(usable) AS rain FROM dated GROUP BY 1, 2, 3),
dry AS (SELECT station_id, year, day, day - CAST(row_number() OVER (PARTITION BY station_id, year ORDER BY day) AS INT) AS run FROM days WHERE rain < 1 - 1e-9),
spells AS (SELECT station_id, year, max(n) AS longest FROM (SELECT station_id, year, run, count(*) AS n FROM dry GROUP BY 1, 2, 3) GROUP BY 1, 2)
SELECT d.station_id, CAST(d.year AS INT) AS year, count(*) AS days, count(*) FILTER (lo < 0) AS frost_days, count(*) FILTER (hi >= 30) AS hot_days,
       sum(rain) AS rain_mm, count(*) FILTER (rain >= 1 - 1e-9) AS wet_days, coalesce(max(s.longest), 0) AS longest_dry_spell
FROM days d LEFT JOIN spells s ON s.station_id = d.station_id AND s.year = d.year GROUP BY 1, 2
