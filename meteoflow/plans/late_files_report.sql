-- late_files_report: reference SQL (DuckDB) over the landing tables, used by tests.
WITH last AS (
  SELECT upload_id, max(CASE WHEN regexp_matches(datetime, '^[0-9]{4}-[0-9]{2}-[0-9]{2}') THEN CAST(try_strptime(substr(datetime, 1, 10), '%Y-%m-%d') AS DATE) END) AS last_reading_date
  FROM readings GROUP BY upload_id
)
SELECT u.upload_id, u.station_id, l.last_reading_date, u.received_at,
       CAST(datediff('day', l.last_reading_date,
                     CAST(DATE '1970-01-01' + CAST(floor(epoch(u.received_at) / 86400) AS INTEGER) AS DATE)) AS INTEGER) AS lag_days
FROM uploads u LEFT JOIN last l ON l.upload_id = u.upload_id
