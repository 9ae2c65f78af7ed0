SELECT strategy, timeframe, shift,
       count(DISTINCT run_id) AS n_runs, count(*) AS n_observed,
       abs(avg(mfe) / nullif(avg(mae), 0)) AS edge_ratio,
       min(run_ratio) AS run_ratio_min, max(run_ratio) AS run_ratio_max,
       count(DISTINCT run_id) FILTER (run_ratio > 1) AS n_runs_with_edge
FROM (
    SELECT *, abs(avg(mfe) OVER step / nullif(avg(mae) OVER step, 0)) AS run_ratio
    FROM order_excursions WHERE mfe IS NOT NULL
    WINDOW step AS (PARTITION BY run_id, shift)
) JOIN test_runs USING (run_id)
GROUP BY ALL
