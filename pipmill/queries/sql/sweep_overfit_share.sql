WITH sized AS (
    SELECT *, max(period_no) OVER (PARTITION BY strategy, symbol, timeframe) + 1 AS n_periods
    FROM period_profits
), scores AS (
    SELECT strategy, symbol, timeframe, n_periods, mask, param_values,
           sum(profit * ((mask >> (6 * period_no // n_periods)) & 1)) AS train,
           sum(profit * (1 - ((mask >> (6 * period_no // n_periods)) & 1))) AS test
    FROM sized, range(64) masks(mask)
    WHERE bit_count(mask) = 3 AND n_periods >= 6
    GROUP BY ALL
), contests AS (
    SELECT strategy, symbol, timeframe, n_periods, mask, count(*) AS n_sets, median(test) AS middle,
           first(test ORDER BY round(train, 6) DESC, param_values) AS winner_test
    FROM scores GROUP BY ALL
)
SELECT strategy, symbol, timeframe, n_sets, n_periods,
       avg((winner_test < middle)::INTEGER) AS overfit_share, avg(winner_test) AS winner_test_mean
FROM contests WHERE n_sets >= 2 GROUP BY ALL
