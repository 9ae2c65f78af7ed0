SELECT run_id, order_no, s.shift, max(pl) AS mfe, min(pl) AS mae
FROM (SELECT DISTINCT run_id, order_no, shift FROM tracker_ticks) s
JOIN tracker_ticks t USING (run_id, order_no)
WHERE t.shift <= s.shift
GROUP BY ALL
