SELECT * EXCLUDE (close_year, close_month, open_weekday)
FROM period_summaries WHERE open_hour IS NOT NULL
