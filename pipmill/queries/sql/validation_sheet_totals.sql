-- The control totals of the sheets in the workbooks of validation runs.
SELECT strategy, symbol, timeframe, period_end, 'EV' AS workbook, sheet,
       count(DISTINCT cohort) AS n_rows,
       generate_series(min(shift), max(shift))::VARCHAR[] AS wide_columns,
       coalesce(sum(edge_ratio), 0) AS value_sum
FROM entry_validation_job GROUP BY strategy, symbol, timeframe, period_end, sheet
UNION ALL
SELECT strategy, symbol, timeframe, period_end, 'MV', sheet, count(*), [], coalesce(sum(pl_mean), 0)
FROM move_validation_job GROUP BY strategy, symbol, timeframe, period_end, sheet
