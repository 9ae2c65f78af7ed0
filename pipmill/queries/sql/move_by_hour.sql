SELECT * EXCLUDE (entry_year) FROM move_distributions WHERE entry_hour IS NOT NULL
