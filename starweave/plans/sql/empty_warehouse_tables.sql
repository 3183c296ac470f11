-- The sixteen history-variant tables after a reset: column counts, no rows.
SELECT table_name, CAST(column_count AS INTEGER) AS column_count, CAST(0 AS BIGINT) AS row_count
FROM (VALUES ('staging.last_update', 2), ('staging.film', 13), ('staging.inventory', 5),
             ('staging.rental', 6), ('staging.payment', 6), ('staging.staff', 6),
             ('staging.address', 4), ('staging.city', 2), ('staging.store', 2),
             ('core.dim_date', 29), ('core.dim_inventory', 11), ('core.dim_staff', 10),
             ('core.fact_payment', 6), ('core.fact_rental', 8),
             ('report.sales_date', 3), ('report.sales_film', 2)) t(table_name, column_count)
