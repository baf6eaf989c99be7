-- anomaly_map: reference SQL (DuckDB) over the landing tables, used by tests.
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
m AS (SELECT station_id, month, avg(temp) AS avg_temp FROM dated GROUP BY 1, 2),
n AS (
  SELECT station_id, substr(month, 6, 2) AS moy, count(*) AS k, avg(avg_temp) AS normal
  FROM m WHERE substr(month, 1, 4) IN ('2020', '2021', '2022') GROUP BY 1, 2
),
a AS (
  SELECT m.station_id, m.month, m.avg_temp - n.normal AS anomaly
  FROM m JOIN n ON n.station_id = m.station_id AND n.moy = substr(m.month, 6, 2) WHERE n.k >= 2
),
placed AS (
  SELECT station_id, latitude, longitude FROM stations
  WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
),
grid AS (
  SELECT y.i - 89.5 AS latitude, x.i - 179.5 AS longitude FROM range(180) y(i), range(360) x(i)
),
near AS (
  SELECT g.latitude, g.longitude, p.station_id, 6371 * 2 * asin(sqrt(least(1, pow(sin(radians(g.latitude - p.latitude) / 2), 2) + cos(radians(p.latitude)) * cos(radians(g.latitude)) * pow(sin(radians(g.longitude - p.longitude) / 2), 2)))) AS km FROM placed p, grid g
)
SELECT latitude, longitude, month, count(*) AS stations,
       sum(anomaly / pow(greatest(km, 1), 2)) / sum(1 / pow(greatest(km, 1), 2)) AS anomaly
FROM near JOIN a USING (station_id) WHERE km <= 250 GROUP BY 1, 2, 3
