WITH levels AS (SELECT unnest([50, 100, 200, 400]) AS level), exits AS (
    SELECT run_id, order_no, s.level AS stop_level, t.level AS target_level,
           coalesce(
               first(pl ORDER BY shift, tick_epoch, pl) FILTER (pl <= -s.level OR pl >= t.level),
               last(pl ORDER BY shift, tick_epoch, pl)
           ) AS result
    FROM tracker_ticks, levels s, levels t
    WHERE pl IS NOT NULL
    GROUP BY run_id, order_no, stop_level, target_level
)
SELECT run_id, stop_level, target_level,
       count(*) FILTER (result <= -stop_level) AS n_stopped,
       count(*) FILTER (result >= target_level) AS n_reached,
       count(*) - n_stopped - n_reached AS n_timed_out,
       avg(result) AS result_mean
FROM exits GROUP BY run_id, stop_level, target_level
