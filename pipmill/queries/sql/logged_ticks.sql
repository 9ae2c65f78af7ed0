-- The good lines of the current logs, with their place in the log.
SELECT strategy, symbol, timeframe, period_end,
       split_part(line, ',', 1)::BIGINT AS order_no,
       split_part(line, ',', 2)::INTEGER AS shift,
       epoch_ms(split_part(line, ',', 3)::BIGINT * 1000) AS tick_time,
       try_cast(nullif(lower(split_part(line, ',', 4)), 'nan') AS DOUBLE) AS pl,
       file_path, line_no
FROM (
    SELECT * EXCLUDE (body, lines), unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no
    FROM (SELECT *, regexp_split_to_array(body, '\r?\n') AS lines FROM log_files)
)
WHERE regexp_full_match(line, '\d{1,18},\d{1,9},\d{1,10},(|[nN][aA][nN]|-?\d+(\.\d+)?)')
