WITH marked AS (
    SELECT *,
           lead(event_time) OVER run AS next_time,
           count(*) FILTER (level >= peak) OVER run AS spell
    FROM profit_curve
    WINDOW run AS (PARTITION BY run_id ORDER BY event_no)
)
SELECT run_id,
       row_number() OVER (PARTITION BY run_id ORDER BY spell) AS episode_no,
       first(event_time ORDER BY event_no) AS start_time,
       first(event_time ORDER BY level, event_no) AS trough_time,
       last(next_time ORDER BY event_no) AS recovery_time,
       count(*) AS n_trades,
       max(peak - level) AS depth
FROM marked WHERE level < peak
GROUP BY run_id, spell
