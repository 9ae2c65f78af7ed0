WITH counts AS (
    SELECT run_id, count(*) AS n_orders, count(*) AS trans,
           count(DISTINCT close_year) AS y, count(DISTINCT close_month) AS ym,
           count(DISTINCT open_hour) AS h, count(DISTINCT open_weekday) AS wd
    FROM trade_measures GROUP BY run_id
)
SELECT run_id, table_name, unnest(['parquet', 'csv']) AS file_format, n_rows, n_orders
FROM counts UNPIVOT (n_rows FOR table_name IN (trans, y, ym, h, wd))
