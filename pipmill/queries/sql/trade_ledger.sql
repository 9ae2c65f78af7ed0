SELECT run_id, order_no,
       o.event_type AS open_type, o.lots, o.event_time AS open_time, o.price AS open_price,
       o.stop_loss, o.take_profit,
       c.event_type AS close_type, c.event_time AS close_time, c.price AS close_price,
       coalesce(s.profit, 0) AS profit,
       s.profit IS NOT NULL AS closed,
       coalesce(m.n_modify, 0) AS n_modify,
       (c.event_type <> 'delete')::INTEGER AS filled
FROM distinct_events o
JOIN distinct_events c USING (run_id, order_no)
LEFT JOIN closings s USING (run_id, order_no)
LEFT JOIN (
    SELECT run_id, order_no, count(*) AS n_modify
    FROM distinct_events WHERE event_type = 'modify' GROUP BY ALL
) m USING (run_id, order_no)
WHERE o.from_start = 1 AND c.from_end = 1
