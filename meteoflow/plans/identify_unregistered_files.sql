-- identify_unregistered_files: reference SQL (DuckDB) over the landing tables, used by tests.
WITH unknown AS (
  SELECT upload_id FROM uploads u WHERE NOT EXISTS (SELECT 1 FROM stations s WHERE s.station_id = u.station_id)
),
lines AS (SELECT upload_id, lower(trim(r.name, ' ')) AS key FROM readings r),
hits AS (
  SELECT l.upload_id, count(DISTINCT s.station_id) AS candidates, min(s.station_id) AS station_id
  FROM lines l JOIN stations s ON lower(trim(s.name, ' ')) = l.key GROUP BY 1
),
counts AS (
  SELECT upload_id, count(*) AS lines, count(*) FILTER (WHERE key IN (SELECT lower(trim(name, ' ')) FROM stations)) AS matched_lines
  FROM lines GROUP BY 1
)
SELECT u.upload_id, coalesce(c.lines, 0) AS lines, coalesce(c.matched_lines, 0) AS matched_lines,
       coalesce(h.candidates, 0) AS candidates, CASE WHEN h.candidates = 1 THEN h.station_id END AS station_id
FROM unknown u LEFT JOIN counts c ON c.upload_id = u.upload_id LEFT JOIN hits h ON h.upload_id = u.upload_id
