WITH months AS (SELECT * FROM monthly_profits JOIN test_runs USING (run_id))
SELECT a.run_id AS run_a, b.run_id AS run_b, strategy,
       count(*) AS n_months,
       CASE WHEN count(DISTINCT a.month_profit) > 1 AND count(DISTINCT b.month_profit) > 1
            THEN corr(a.month_profit, b.month_profit) END AS correlation,
       count(*) FILTER (a.month_profit < 0 AND b.month_profit < 0) AS n_both_lost
FROM months a JOIN months b USING (strategy, month)
WHERE a.run_id < b.run_id
GROUP BY run_a, run_b, strategy
HAVING count(*) >= 6
