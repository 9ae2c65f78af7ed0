-- The logged ticks of expected validation runs, with the time of their order's first line.
SELECT *, first(tick_time) OVER (
           PARTITION BY strategy, symbol, timeframe, period_end, order_no
           ORDER BY file_path, line_no
       ) AS entry_time
FROM logged_ticks
SEMI JOIN (SELECT * FROM run_grid WHERE job_kind = 'validation')
    USING (strategy, symbol, timeframe, period_end)
