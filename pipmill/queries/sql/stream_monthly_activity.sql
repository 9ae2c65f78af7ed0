SELECT strategy, strftime(event_time, '%Y-%m') AS event_month, count(*) AS n_events,
       count(*) FILTER (event_type IN ('buy', 'sell')) AS n_fills,
       count(*) FILTER (event_type = 'modify') AS n_modify,
       count(*) FILTER (event_type = 'delete') AS n_deleted,
       count(*) FILTER (profit > 0) AS n_wins,
       count(*) FILTER (profit < 0) AS n_losses,
       coalesce(sum(profit), 0) AS profit_sum
FROM distinct_events JOIN test_runs USING (run_id) GROUP BY ALL
