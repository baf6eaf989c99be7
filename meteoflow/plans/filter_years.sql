-- filter_years: reference SQL (DuckDB) over the landing tables, used by tests.
WITH typed AS (
  SELECT r.upload_id, u.station_id, r.name, r.datetime,
         CASE WHEN lower(regexp_replace(r.temp, '^\s+|\s+$', '', 'g')) IN ('nan', '+nan', '-nan') THEN CAST('NaN' AS DOUBLE) WHEN lower(regexp_replace(r.temp, '^\s+|\s+$', '', 'g')) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('inf' AS DOUBLE) WHEN lower(regexp_replace(r.temp, '^\s+|\s+$', '', 'g')) IN ('-inf', '-infinity') THEN CAST('-inf' AS DOUBLE) WHEN regexp_full_match(regexp_replace(r.temp, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[dDfF]?') THEN TRY_CAST(regexp_replace(regexp_replace(r.temp, '^\s+|\s+$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END AS temp,
         CASE WHEN lower(regexp_replace(r.humidity, '^\s+|\s+$', '', 'g')) IN ('nan', '+nan', '-nan') THEN CAST('NaN' AS DOUBLE) WHEN lower(regexp_replace(r.humidity, '^\s+|\s+$', '', 'g')) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('inf' AS DOUBLE) WHEN lower(regexp_replace(r.humidity, '^\s+|\s+$', '', 'g')) IN ('-inf', '-infinity') THEN CAST('-inf' AS DOUBLE) WHEN regexp_full_match(regexp_replace(r.humidity, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[dDfF]?') THEN TRY_CAST(regexp_replace(regexp_replace(r.humidity, '^\s+|\s+$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END AS humidity,
         CASE WHEN lower(regexp_replace(r.windspeed, '^\s+|\s+$', '', 'g')) IN ('nan', '+nan', '-nan') THEN CAST('NaN' AS DOUBLE) WHEN lower(regexp_replace(r.windspeed, '^\s+|\s+$', '', 'g')) IN ('inf', '+inf', 'infinity', '+infinity') THEN CAST('inf' AS DOUBLE) WHEN lower(regexp_replace(r.windspeed, '^\s+|\s+$', '', 'g')) IN ('-inf', '-infinity') THEN CAST('-inf' AS DOUBLE) WHEN regexp_full_match(regexp_replace(r.windspeed, '^\s+|\s+$', '', 'g'), '[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?[dDfF]?') THEN TRY_CAST(regexp_replace(regexp_replace(r.windspeed, '^\s+|\s+$', '', 'g'), '[dDfF]$', '') AS DOUBLE) END AS windspeed,
         r.received_at
  FROM readings r LEFT JOIN uploads u ON u.upload_id = r.upload_id
),
sides AS (
  SELECT pair_id, 'L' AS side, left_station_id AS station_id FROM station_pairs
  UNION ALL
  SELECT pair_id, 'R' AS side, right_station_id AS station_id FROM station_pairs
),
l AS (SELECT s.pair_id, t.datetime, t.temp FROM typed t JOIN sides s ON s.station_id = t.station_id AND s.side = 'L'),
r AS (SELECT s.pair_id, t.datetime, t.temp FROM typed t JOIN sides s ON s.station_id = t.station_id AND s.side = 'R'),
daily AS (
  SELECT r.pair_id, l.temp AS left_temp, r.temp AS right_temp, substr(l.datetime, 1, 7) AS month,
         round(abs(r.temp - l.temp), 0) AS difference
  FROM r LEFT JOIN l ON l.pair_id = r.pair_id AND l.datetime = r.datetime
),
gaps AS (SELECT pair_id, month, max(difference) AS max_difference FROM daily GROUP BY 1, 2)
SELECT pair_id, month, max_difference FROM gaps WHERE substr(month, 1, 4) IN ('2020', '2021', '2022')
