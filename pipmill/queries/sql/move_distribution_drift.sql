WITH samples AS (
    SELECT run_id, shift, entry_year, list(pl) AS later,
           lag(entry_year) OVER years AS previous_year, lag(list(pl)) OVER years AS earlier
    FROM tracker_ticks JOIN utc_entries USING (run_id, order_no)
    WHERE pl IS NOT NULL
    GROUP BY run_id, shift, entry_year
    WINDOW years AS (PARTITION BY run_id, shift ORDER BY entry_year)
), pooled AS (
    SELECT run_id, shift, entry_year, previous_year,
           len(later) AS n_ticks, len(earlier) AS n_previous, unnest(later || earlier) AS pl,
           generate_subscripts(later || earlier, 1) <= len(later) AS is_later
    FROM samples WHERE previous_year IS NOT NULL
), gaps AS (
    SELECT *, abs(count(*) FILTER (is_later) OVER at_most * n_previous
                  - count(*) FILTER (NOT is_later) OVER at_most * n_ticks) AS gap
    FROM pooled WINDOW at_most AS (PARTITION BY run_id, shift, entry_year ORDER BY pl)
)
SELECT run_id, shift, entry_year, previous_year, n_ticks, n_previous,
       max(gap) / (n_ticks * n_previous) AS distance, first(pl ORDER BY gap DESC, pl) AS gap_pl,
       distance > 1.358 * sqrt(1 / n_ticks + 1 / n_previous) AS drifted
FROM gaps GROUP BY run_id, shift, entry_year, previous_year, n_ticks, n_previous
