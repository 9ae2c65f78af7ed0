WITH months AS (
    SELECT run_id, month, n_trades, coalesce(month_profit, 0) AS month_profit, won, lost
    FROM (
        SELECT run_id, unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS month
        FROM monthly_profits GROUP BY run_id
    ) LEFT JOIN monthly_profits USING (run_id, month)
)
SELECT m.run_id, strftime(m.month, '%Y-%m') AS close_month, m.month_profit,
       count(*)::INTEGER AS n_months,
       coalesce(sum(w.n_trades), 0)::BIGINT AS n_trades,
       sum(w.month_profit) AS net_profit,
       sum(w.won) / nullif(abs(sum(w.lost)), 0) AS profit_factor,
       CASE WHEN count(DISTINCT w.month_profit) > 1
            THEN avg(w.month_profit) / stddev_samp(w.month_profit) END AS sr
FROM months m
JOIN months w ON w.run_id = m.run_id AND w.month BETWEEN m.month - INTERVAL 11 MONTH AND m.month
GROUP BY m.run_id, m.month, m.month_profit
