-- The current version of each tracker log, with the run keys in its folder names.
SELECT file_path, body,
       split_part(file_path, '/', 1)[10:] AS strategy,
       split_part(file_path, '/', 2)[8:] AS symbol,
       split_part(file_path, '/', 3)[11:] AS timeframe,
       try_cast(split_part(file_path, '/', 4)[12:] AS DATE) AS period_end
FROM tracker_logs
WHERE year(period_end) > 0 AND regexp_full_match(
    file_path, 'strategy=[^/]+/symbol=[^/]+/timeframe=[^/]+/period_end=\d{4}-\d\d-\d\d/[^/]+\.csv'
)
QUALIFY row_number() OVER (PARTITION BY file_path ORDER BY modified_at DESC, file_id DESC) = 1
