SELECT 'Y2021' AS cohort, t.*
FROM tracker_ticks t JOIN utc_entries USING (run_id, order_no) WHERE entry_year = 2021
UNION ALL
SELECT 'H09', t.*
FROM tracker_ticks t JOIN utc_entries USING (run_id, order_no) WHERE entry_hour = 9
