-- pair_compare_extremes: reference SQL (DuckDB) over the landing tables, used by tests.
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
stats AS (
  SELECT station_id, substr(datetime, 1, 7) AS month,
         avg(temp) AS avg_temp, avg(windspeed) AS wind_avg,
         CASE WHEN avg(windspeed) < 0 THEN CAST('NaN' AS DOUBLE) ELSE sqrt(avg(windspeed)) END AS wind_sqrt_avg,
         min(temp) AS temp_min, max(temp) AS temp_max
  FROM typed WHERE station_id IS NOT NULL GROUP BY 1, 2
),
per_side AS (SELECT s.pair_id, s.side, st.* FROM stats st JOIN sides s ON s.station_id = st.station_id)
SELECT pair_id, month, substr(month, 3) AS label,
       max(CASE WHEN side = 'L' THEN temp_min END) AS left_temp_min,
       max(CASE WHEN side = 'L' THEN temp_max END) AS left_temp_max,
       max(CASE WHEN side = 'R' THEN temp_min END) AS right_temp_min,
       max(CASE WHEN side = 'R' THEN temp_max END) AS right_temp_max
FROM per_side WHERE month IS NOT NULL
GROUP BY pair_id, month
