SELECT run_id, entry_hour, shift, n_orders,
       count(mfe) AS n_observed, abs(avg(mfe) / nullif(avg(mae), 0)) AS edge_ratio
FROM (SELECT *, count(*) OVER (PARTITION BY run_id, entry_hour) AS n_orders FROM utc_entries)
JOIN order_excursions USING (run_id, order_no)
GROUP BY ALL
