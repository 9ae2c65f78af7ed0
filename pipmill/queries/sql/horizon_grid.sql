SELECT run_id, order_no, shift, entry_year, entry_hour, mfe, mae
FROM utc_entries
JOIN (
    SELECT run_id, unnest(generate_series(min(shift), max(shift)))::INTEGER AS shift
    FROM tracker_ticks GROUP BY run_id
) USING (run_id)
LEFT JOIN order_excursions USING (run_id, order_no, shift)
