WITH signals AS (
    SELECT run_id, symbol, timeframe, list(DISTINCT floor(entry_epoch / 60)::BIGINT) AS minutes
    FROM utc_entries JOIN test_runs USING (run_id) GROUP BY ALL
)
SELECT a.run_id AS run_a, b.run_id AS run_b, symbol, timeframe,
       len(list_intersect(a.minutes, b.minutes)) AS n_shared,
       n_shared / (len(a.minutes) + len(b.minutes) - n_shared) AS overlap
FROM signals a JOIN signals b USING (symbol, timeframe)
WHERE a.run_id < b.run_id AND overlap >= 0.5
