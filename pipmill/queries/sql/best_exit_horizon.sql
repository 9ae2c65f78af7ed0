WITH steps AS (
    SELECT run_id, order_no, shift, avg(pl) AS pl
    FROM tracker_ticks WHERE pl IS NOT NULL GROUP BY ALL
)
SELECT run_id, n_orders, shift AS best_shift, count(*) AS n_observed, avg(pl) AS pl_mean,
       avg((pl > 0)::INTEGER) AS positive_share
FROM steps
JOIN (SELECT run_id, count(DISTINCT order_no) AS n_orders FROM steps GROUP BY run_id) USING (run_id)
GROUP BY run_id, n_orders, shift
HAVING 2 * count(*) >= n_orders
QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY round(avg(pl), 6) DESC, shift) = 1
