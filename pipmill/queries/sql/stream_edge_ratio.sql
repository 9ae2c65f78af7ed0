SELECT run_id, shift, count(mfe) AS n_observed, avg(mfe) AS mfe_mean, avg(mae) AS mae_mean,
       abs(mfe_mean / nullif(mae_mean, 0)) AS edge_ratio
FROM order_excursions GROUP BY run_id, shift
