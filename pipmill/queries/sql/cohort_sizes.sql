SELECT run_id, sheet, cohort, count(*) AS n_orders FROM sheet_members GROUP BY ALL
