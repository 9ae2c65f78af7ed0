SELECT run_id, order_no, symbol,
       if(open_type LIKE 'buy%', 'long', 'short') AS side,
       coalesce(i.pip_value, 1000) AS pip_value,
       profit / nullif(coalesce(i.pip_value, 1000) * lots, 0) AS pips,
       if(side = 'long', close_price - open_price, open_price - close_price) AS price_move,
       price_move / nullif(abs(open_price - nullif(stop_loss, 0)), 0) AS r,
       coalesce(f.filled_at, open_time) AS fill_time,
       date_diff('second', open_time, fill_time) AS wait_seconds,
       date_diff('second', fill_time, close_time) AS hold_seconds
FROM trade_ledger
LEFT JOIN (
    SELECT run_id, order_no, first(event_time ORDER BY event_no) AS filled_at
    FROM order_events WHERE event_type IN ('buy', 'sell') GROUP BY ALL
) f USING (run_id, order_no)
LEFT JOIN test_runs USING (run_id)
LEFT JOIN instruments i USING (symbol)
WHERE closed
