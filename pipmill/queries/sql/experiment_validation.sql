WITH counted AS (
    SELECT *, job_kind = 'sweep' AS is_sweep,
           coalesce(list_unique(symbols), 0)::INTEGER AS n_symbols,
           coalesce(list_unique(timeframes), 0)::INTEGER AS n_timeframes
    FROM experiments LEFT JOIN set_files ON file_name = strategy || '.set'
)
SELECT experiment_id, job_kind, strategy,
       CASE
           WHEN test_model IS NULL OR timeframes IS NULL OR symbols IS NULL OR date_from IS NULL
               OR date_to IS NULL OR (is_sweep AND period_months IS NULL) THEN 'missing_setting'
           WHEN date_from > date_to THEN 'bad_dates'
           WHEN is_sweep AND period_months < 1 THEN 'bad_period'
           WHEN n_symbols = 0 OR n_timeframes = 0 THEN 'nothing_to_run'
           WHEN is_sweep AND body IS NULL THEN 'no_parameter_file'
           WHEN is_sweep AND strategy NOT IN (SELECT strategy FROM swept_parameters)
               THEN 'nothing_swept'
           ELSE 'ok'
       END AS status,
       n_symbols, n_timeframes
FROM counted
