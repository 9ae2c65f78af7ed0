-- Each order once for each of the three edge sheets, with its cohort there.
SELECT run_id, order_no,
       unnest(['ER_Year_hour', 'ER_Year', 'ER_hour']) AS sheet,
       unnest([printf('%d-%02d', entry_year, entry_hour), printf('%d', entry_year),
               printf('%02d', entry_hour)])
           AS cohort
FROM utc_entries
