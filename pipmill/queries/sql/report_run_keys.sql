WITH paths AS (
    SELECT file_path, last(file_id ORDER BY modified_at, file_id) AS file_id,
           count(*) AS n_versions,
           regexp_extract(
               regexp_replace(file_path, '^OPT_([^/]+)/RESULT-OPT-', 'BKT_\1/RESULT-'),
               '^BKT_([^/]+)/RESULT-([^/]+)-(\d{4}\.\d\d\.\d\d)-([[:alnum:]]+)\.html$',
               ['strategy', 'symbol', 'day', 'timeframe']
           ) AS parts,
           try_strptime(parts['day'], '%Y.%m.%d')::DATE AS day
    FROM report_files GROUP BY file_path
)
SELECT file_path, file_id, n_versions,
       coalesce(kind, 'other') AS job_kind, strategy, symbol, timeframe, period_end
FROM paths
LEFT JOIN (
    SELECT file_path, if(file_path LIKE 'BKT%', 'backtest', 'sweep') AS kind,
           parts.strategy, parts.symbol, parts.timeframe, day AS period_end
    FROM paths WHERE year(day) > 0
) USING (file_path)
