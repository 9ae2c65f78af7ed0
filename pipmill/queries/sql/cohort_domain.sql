SELECT run_id, count(DISTINCT order_no) AS n_orders,
       list_sort(list(DISTINCT entry_year)) AS entry_years,
       list_sort(list(DISTINCT entry_hour)) AS entry_hours,
       min(shift) AS min_shift, max(shift) AS max_shift
FROM tracker_ticks JOIN utc_entries USING (run_id, order_no) GROUP BY run_id
