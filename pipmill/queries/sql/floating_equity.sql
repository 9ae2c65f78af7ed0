-- Every order of a run is valued at every instant of that run.
WITH marks AS (
    SELECT run_id, order_no, tick_epoch, first(pl ORDER BY shift DESC, pl) AS pl,
           lead(tick_epoch) OVER (PARTITION BY run_id, order_no ORDER BY tick_epoch) AS until
    FROM tracker_ticks WHERE pl IS NOT NULL GROUP BY run_id, order_no, tick_epoch
), valued AS (
    SELECT run_id, instant, sum(pl) AS equity,
           sum(pl) FILTER (until IS NOT NULL OR tick_epoch = instant) AS open_pl,
           count(*) FILTER (until IS NOT NULL OR tick_epoch = instant) AS n_open
    FROM (SELECT DISTINCT run_id, tick_epoch AS instant FROM marks)
    JOIN marks USING (run_id)
    WHERE tick_epoch <= instant AND (until IS NULL OR instant < until)
    GROUP BY run_id, instant
), fallen AS (
    SELECT *, greatest(max(equity) OVER (PARTITION BY run_id ORDER BY instant), 0) - equity AS fall
    FROM valued
)
SELECT run_id, epoch_ms(instant * 1000)::DATE AS tick_day,
       last(equity ORDER BY instant) AS equity_close, min(equity) AS equity_low,
       max(fall) AS max_drawdown, min(open_pl) AS worst_open_pl, max(n_open) AS peak_open_orders
FROM fallen GROUP BY run_id, tick_day
