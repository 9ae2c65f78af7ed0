SELECT run_id, level_pct, event_no, event_time, balance, peak
FROM (
    SELECT *, max(balance) OVER (PARTITION BY run_id ORDER BY event_no) AS peak
    FROM distinct_events WHERE balance IS NOT NULL
), unnest([5, 10, 20]) levels(level_pct)
WHERE peak > 0 AND 100 * (peak - balance) >= level_pct * peak
QUALIFY row_number() OVER (PARTITION BY run_id, level_pct ORDER BY event_no) = 1
