WITH grids AS (
    SELECT strategy, count(*) AS n_swept, product(n_values) AS n_sets
    FROM parameter_ranges GROUP BY ALL HAVING count(n_values) = count(*)
), placed AS (
    SELECT *, round((number_value - range_start) / range_step) AS k
    FROM pass_parameters JOIN parameter_ranges USING (strategy, name) JOIN grids USING (strategy)
    WHERE k BETWEEN 0 AND n_values - 1
          AND abs(number_value - (range_start + k * range_step)) <= abs(range_step) * 0.000001
), hits AS (
    SELECT strategy, symbol, timeframe, period_end, pass_no,
           list(k::BIGINT ORDER BY position) AS grid_set,
           coalesce(list(name ORDER BY position) FILTER (n_values > 1 AND k IN (0, n_values - 1)),
                    []) AS limits
    FROM placed GROUP BY strategy, symbol, timeframe, period_end, pass_no
    HAVING count(*) = min(n_swept)
)
SELECT strategy, symbol, timeframe, period_end, count(*) AS n_passes,
       CASE WHEN n_sets > 0 THEN count(*) - count(grid_set) END AS n_stray,
       CASE WHEN n_sets > 0 THEN count(DISTINCT grid_set) END AS n_tested,
       count(DISTINCT grid_set) / n_sets AS coverage,
       first(limits ORDER BY profit DESC, pass_no) FILTER (grid_set IS NOT NULL) AS at_limit
FROM (SELECT DISTINCT * FROM sweep_passes)
LEFT JOIN hits USING (strategy, symbol, timeframe, period_end, pass_no)
LEFT JOIN grids USING (strategy)
GROUP BY strategy, symbol, timeframe, period_end, n_sets
