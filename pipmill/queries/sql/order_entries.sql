-- Tokyo has been nine hours ahead of UTC all year since 1952.
SELECT run_id, order_no, entry_epoch,
       epoch_ms(entry_epoch * 1000) + INTERVAL 9 HOUR AS entry_time,
       year(entry_time)::INTEGER AS entry_year, hour(entry_time)::INTEGER AS entry_hour, n_rows
FROM utc_entries
