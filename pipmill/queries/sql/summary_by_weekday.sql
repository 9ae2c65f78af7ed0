SELECT * EXCLUDE (close_year, close_month, open_hour)
FROM period_summaries WHERE open_weekday IS NOT NULL
