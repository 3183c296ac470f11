SELECT n.table_name,
       coalesce(max(l.update_dt), TIMESTAMP '1900-01-01 00:00:00') AS watermark
FROM (VALUES ('staging.inventory'), ('staging.staff')) n(table_name)
LEFT JOIN load_log l ON l.table_name = n.table_name
GROUP BY n.table_name
