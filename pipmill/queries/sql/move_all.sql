SELECT * EXCLUDE (entry_year, entry_hour)
FROM move_distributions WHERE entry_year IS NULL AND entry_hour IS NULL
