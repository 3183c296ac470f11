-- Both fact tables after clearing them.
SELECT table_name, CAST(0 AS BIGINT) AS row_count
FROM (VALUES ('core.fact_payment'), ('core.fact_rental')) t(table_name)
