WITH paths AS (
    SELECT run_id, order_no, count(*) AS n_rows, count(*) - count(pl) AS n_null_pl,
           count(DISTINCT shift) AS n_shifts, min(shift) AS first_shift, max(shift) AS last_shift,
           count(DISTINCT shift) FILTER (n_values > 1) AS n_conflicts
    FROM (
        SELECT *, count(DISTINCT pl) OVER (PARTITION BY run_id, order_no, shift) AS n_values
        FROM tracker_ticks
    ) GROUP BY ALL
), usual AS (
    SELECT run_id, last_shift AS usual_last_shift FROM paths GROUP BY run_id, last_shift
    QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY count(*) DESC, last_shift DESC) = 1
)
SELECT run_id, sum(n_rows)::BIGINT AS n_rows, sum(n_null_pl)::BIGINT AS n_null_pl,
       count(*) AS n_orders, sum(n_rows - n_shifts)::BIGINT AS n_repeats,
       sum(n_conflicts)::BIGINT AS n_conflicts,
       sum(last_shift - first_shift + 1 - n_shifts)::BIGINT AS n_missing_shifts,
       usual_last_shift,
       count(*) FILTER (last_shift < usual_last_shift) AS n_ended_early,
       count(*) FILTER (last_shift > usual_last_shift) AS n_overran
FROM paths JOIN usual USING (run_id) GROUP BY run_id, usual_last_shift
