SELECT * EXCLUDE (close_year, open_hour, open_weekday)
FROM period_summaries WHERE close_month IS NOT NULL
