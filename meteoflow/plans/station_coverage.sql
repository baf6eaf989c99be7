-- station_coverage: reference SQL (DuckDB) over the landing tables, used by tests.
WITH days AS (
  SELECT DISTINCT u.station_id, CASE WHEN regexp_matches(r.datetime, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(substr(r.datetime, 1, 10), '%Y-%m-%d') AS DATE) END AS day
  FROM readings r JOIN uploads u ON u.upload_id = r.upload_id
  WHERE u.station_id IS NOT NULL
),
per_month AS (
  SELECT station_id, strftime(day, '%Y-%m') AS month, count(*) AS days_reported,
         CAST(day(last_day(min(day))) AS INTEGER) AS days_in_month
  FROM days WHERE day IS NOT NULL GROUP BY 1, 2
)
SELECT station_id, month, days_reported, days_in_month, days_in_month - days_reported AS missing_days FROM per_month
