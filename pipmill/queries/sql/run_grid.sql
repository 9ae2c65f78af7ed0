SELECT DISTINCT job_kind, e.strategy, symbol, timeframe,
       coalesce(p.period_end, date_to) AS period_end,
       coalesce(p.period_start, date_from) AS period_start,
       test_model
FROM experiments e LEFT JOIN sweep_periods p USING (experiment_id),
     unnest(symbols) s(symbol), unnest(timeframes) t(timeframe)
WHERE test_model IS NOT NULL AND date_from <= date_to
  AND symbol IS NOT NULL AND timeframe IS NOT NULL
  AND (job_kind <> 'sweep' OR period_no IS NOT NULL)
