WITH calendar AS (
    SELECT run_id,
           unnest(generate_series(min(event_time)::DATE, max(event_time), INTERVAL 1 DAY))::DATE
               AS trade_day
    FROM closings GROUP BY run_id
), days AS (
    SELECT d.run_id, trade_day, count(profit) AS n_trades, coalesce(sum(profit), 0) AS day_profit,
           sum(day_profit) OVER (PARTITION BY d.run_id ORDER BY trade_day) AS cum_profit
    FROM calendar d LEFT JOIN closings c ON c.run_id = d.run_id AND event_time::DATE = trade_day
    GROUP BY d.run_id, trade_day
)
SELECT *,
       greatest(0, max(cum_profit) OVER (PARTITION BY run_id ORDER BY trade_day)) - cum_profit
           AS drawdown
FROM days
