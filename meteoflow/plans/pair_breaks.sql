-- pair_breaks: reference SQL (DuckDB) over the landing tables, used by tests.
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
gaps AS (
  SELECT p.pair_id, r.day, r.temp - l.temp AS gap
  FROM station_pairs p JOIN days r ON r.station_id = p.right_station_id JOIN days l ON l.station_id = p.left_station_id AND l.day = r.day
),
vals AS (SELECT pair_id, day, gap - avg(gap) OVER (PARTITION BY pair_id, month(day)) AS v FROM gaps),
splits AS (
  SELECT e.pair_id, e.day, l.n, l.v - e.v AS shift, e.m * l.n / (e.m + l.n) AS balance
  FROM (SELECT a.pair_id, a.day, count(*) AS m, avg(b.v) AS v FROM vals a JOIN vals b ON b.pair_id = a.pair_id AND b.day < a.day GROUP BY 1, 2) e
  JOIN (SELECT a.pair_id, a.day, count(*) AS n, avg(b.v) AS v FROM vals a JOIN vals b ON b.pair_id = a.pair_id AND b.day >= a.day GROUP BY 1, 2) l
    ON l.pair_id = e.pair_id AND l.day = e.day
),
totals AS (SELECT pair_id, count(*) AS days, var_pop(v) AS spread, max(v) - min(v) > 1e-9 AS varies FROM vals GROUP BY 1),
best AS (
  SELECT s.pair_id, s.day, s.shift, s.shift * s.shift * s.balance / t.spread AS score
  FROM splits s JOIN totals t ON t.pair_id = s.pair_id WHERE t.varies
  QUALIFY row_number() OVER (PARTITION BY s.pair_id ORDER BY round(s.shift * s.shift * s.balance / t.spread, 9) DESC, s.day) = 1
)
SELECT p.pair_id, coalesce(t.days, 0) AS days, b.day AS break_day, b.shift, b.score
FROM station_pairs p LEFT JOIN totals t ON t.pair_id = p.pair_id LEFT JOIN best b ON b.pair_id = p.pair_id
