SELECT * EXCLUDE (entry_hour) FROM move_distributions WHERE entry_year IS NOT NULL
