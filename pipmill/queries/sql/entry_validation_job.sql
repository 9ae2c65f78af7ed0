WITH horizons AS (
    SELECT strategy, symbol, timeframe, period_end,
           unnest(generate_series(min(shift), max(shift)))::INTEGER AS horizon
    FROM validated_ticks GROUP BY strategy, symbol, timeframe, period_end
), paths AS (
    SELECT strategy, symbol, timeframe, period_end, entry_time, horizon,
           CASE WHEN bool_or(shift = horizon) THEN max(pl) FILTER (shift <= horizon) END AS mfe,
           CASE WHEN bool_or(shift = horizon) THEN min(pl) FILTER (shift <= horizon) END AS mae
    FROM validated_ticks JOIN horizons USING (strategy, symbol, timeframe, period_end)
    GROUP BY strategy, symbol, timeframe, period_end, order_no, entry_time, horizon
)
SELECT strategy, symbol, timeframe, period_end, sheet, cohort, horizon AS shift,
       count(*) AS n_orders, abs(avg(mfe) / nullif(avg(mae), 0)) AS edge_ratio
FROM (
    SELECT *, unnest(['ER_Year_hour', 'ER_Year', 'ER_hour']) AS sheet,
           unnest([strftime(entry_time, '%Y-%H'), strftime(entry_time, '%Y'),
                   strftime(entry_time, '%H')])
               AS cohort
    FROM paths
)
GROUP BY ALL
