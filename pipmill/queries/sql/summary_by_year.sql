SELECT * EXCLUDE (close_month, open_hour, open_weekday)
FROM period_summaries WHERE close_year IS NOT NULL
