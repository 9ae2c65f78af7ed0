WITH leads AS (
    SELECT *, round(profit - avg(profit) OVER period, 6) AS lead
    FROM period_profits
    WINDOW period AS (PARTITION BY strategy, symbol, timeframe, period_end)
)
SELECT strategy, symbol, timeframe, count(*) AS n_steps,
       CASE WHEN count(DISTINCT a.lead) > 1 AND count(DISTINCT b.lead) > 1
            THEN corr(a.lead, b.lead) END AS lead_correlation,
       avg((b.lead > 0)::INTEGER) FILTER (a.lead > 0) AS kept_lead_share
FROM leads a JOIN leads b USING (strategy, symbol, timeframe, param_values)
WHERE b.period_no = a.period_no + 1
GROUP BY ALL
