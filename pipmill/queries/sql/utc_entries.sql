-- Each tracked order's entry in UTC.
SELECT run_id, order_no, min(tick_epoch) AS entry_epoch, count(*) AS n_rows,
       year(epoch_ms(entry_epoch * 1000))::INTEGER AS entry_year,
       hour(epoch_ms(entry_epoch * 1000))::INTEGER AS entry_hour
FROM tracker_ticks GROUP BY run_id, order_no
