-- Each closing with its run's profit so far and the highest such profit, counting the start at 0.
SELECT *, greatest(0, max(level) OVER (PARTITION BY run_id ORDER BY event_no)) AS peak
FROM (SELECT *, sum(profit) OVER (PARTITION BY run_id ORDER BY event_no) AS level FROM closings)
