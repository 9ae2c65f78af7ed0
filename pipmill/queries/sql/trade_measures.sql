SELECT run_id, order_no,
       profit / nullif(1000 * lots, 0) AS pips,
       abs(open_price - stop_loss) AS risk,
       if(open_type = 'buy', close_price - open_price, open_price - close_price) AS price_move,
       price_move / nullif(risk, 0) AS r,
       CASE WHEN profit > 0 THEN 1 WHEN profit < 0 THEN 0 END AS win,
       date_diff('second', open_time, close_time) AS hold_seconds,
       format('{}D/{}H/{}M',
              floor(hold_seconds / 86400)::BIGINT,
              (hold_seconds % 86400 + 86400) % 86400 // 3600,
              (hold_seconds % 3600 + 3600) % 3600 // 60) AS hold_label,
       strftime(close_time, '%Y') AS close_year,
       strftime(close_time, '%Y-%m') AS close_month,
       strftime(open_time, '%H') AS open_hour,
       ['1:月', '2:火', '3:水', '4:木', '5:金', '6:土', '7:日'][isodow(open_time)] AS open_weekday
FROM trade_ledger
