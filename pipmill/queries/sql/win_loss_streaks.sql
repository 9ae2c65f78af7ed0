WITH islands AS (
    SELECT run_id, event_no, profit, profit > 0 AS won,
           row_number() OVER (PARTITION BY run_id ORDER BY event_no)
           - row_number() OVER (PARTITION BY run_id, profit > 0 ORDER BY event_no) AS island
    FROM closings WHERE profit <> 0
), streaks AS (
    SELECT run_id, won, count(*) AS n, sum(profit) AS amount, min(event_no) AS began
    FROM islands GROUP BY run_id, won, island
)
SELECT run_id,
       coalesce(max(n) FILTER (won), 0) AS max_win_streak,
       coalesce(first(amount ORDER BY n DESC, began) FILTER (won), 0) AS max_win_streak_amount,
       coalesce(max(n) FILTER (NOT won), 0) AS max_loss_streak,
       coalesce(first(amount ORDER BY n DESC, began) FILTER (NOT won), 0) AS max_loss_streak_amount,
       avg(n) FILTER (won) AS avg_win_streak,
       avg(n) FILTER (NOT won) AS avg_loss_streak
FROM (SELECT DISTINCT run_id FROM closings) LEFT JOIN streaks USING (run_id)
GROUP BY run_id
