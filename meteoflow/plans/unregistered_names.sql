-- unregistered_names: reference SQL (DuckDB) over the landing tables, used by tests.
SELECT name, count(*) AS lines, count(DISTINCT upload_id) AS files
FROM readings
WHERE name IS NOT NULL AND name NOT IN (SELECT name FROM stations)
GROUP BY name
