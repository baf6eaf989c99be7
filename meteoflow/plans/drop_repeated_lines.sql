-- drop_repeated_lines: reference SQL (DuckDB) over the landing tables, used by tests.
SELECT DISTINCT name, datetime, temp, humidity, windspeed, precip, winddir, conditions, remarks, upload_id, received_at FROM readings
