SELECT experiment_id, k::INTEGER AS period_no, strategy,
       date_from + period_no * (30 * period_months + 1) AS period_start,
       period_start + 30 * period_months AS period_end,
       strftime(period_start, '%Y.%m.%d-') || strftime(period_end, '%Y.%m.%d') AS test_period
FROM (
    SELECT *, unnest(generate_series(0, (date_to - date_from) // (30 * period_months + 1))) AS k
    FROM experiments WHERE job_kind = 'sweep' AND date_from <= date_to AND period_months >= 1
)
