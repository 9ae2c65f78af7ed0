-- Each run's results in the calendar months in which it has closings.
SELECT run_id, date_trunc('month', event_time) AS month, count(*) AS n_trades,
       sum(profit) AS month_profit, sum(greatest(profit, 0)) AS won, sum(least(profit, 0)) AS lost
FROM closings GROUP BY ALL
