WITH observed AS (
    SELECT run_id, shift, entry_year, entry_hour, mfe, mae
    FROM order_excursions JOIN utc_entries USING (run_id, order_no) WHERE mfe IS NOT NULL
), past AS (
    SELECT run_id, shift, tested.entry_year, entry_hour,
           count(*) >= 10 AND round(abs(avg(mfe) / nullif(avg(mae), 0)), 9) > 1 AS had_edge
    FROM (SELECT DISTINCT run_id, shift, entry_year FROM observed) tested
    JOIN observed earlier USING (run_id, shift)
    WHERE earlier.entry_year < tested.entry_year GROUP BY ALL
), choices AS (
    SELECT run_id, shift, entry_year,
           coalesce(list(entry_hour ORDER BY entry_hour) FILTER (had_edge), []) AS chosen_hours
    FROM past GROUP BY ALL
)
SELECT run_id, shift, entry_year, chosen_hours,
       count(*) AS n_observed, abs(avg(mfe) / nullif(avg(mae), 0)) AS edge_all,
       count(*) FILTER (is_chosen) AS n_chosen,
       abs(avg(mfe) FILTER (is_chosen) / nullif(avg(mae) FILTER (is_chosen), 0)) AS edge_chosen
FROM (SELECT *, list_contains(chosen_hours, entry_hour) AS is_chosen
      FROM observed JOIN choices USING (run_id, shift, entry_year))
GROUP BY ALL
