-- The start, step, stop and number of values of each swept parameter.
WITH lines AS (
    SELECT file_name[:-5] AS strategy,
           regexp_replace(unnest(string_split(body, chr(10))), '[\s\pZ]+$', '') AS line,
           generate_subscripts(string_split(body, chr(10)), 1) AS line_no
    FROM set_files WHERE file_name LIKE '%.set'
), texts AS (
    SELECT strategy, split_part(line, ',', 1) AS name, line[instr(line, ',') + 1] AS part,
           arg_max(line[instr(line, ',') + 3:], line_no) AS text_value
    FROM lines WHERE regexp_matches(line, '^[^,]*,[123]=') GROUP BY ALL
), numbers AS (
    SELECT *, try_cast(text_value AS DOUBLE) AS number FROM texts
    WHERE regexp_full_match(text_value, ' *[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?')
          AND isfinite(number)
), spans AS (
    SELECT strategy, position, name, max(number) FILTER (part = '1') AS range_start,
           max(number) FILTER (part = '2') AS range_step,
           max(number) FILTER (part = '3') AS range_stop,
           floor((range_stop - range_start) / nullif(range_step, 0) + 0.000001) AS steps
    FROM swept_parameters LEFT JOIN numbers USING (strategy, name)
    GROUP BY strategy, position, name
)
SELECT * EXCLUDE (steps), CASE WHEN steps >= 0 THEN try_cast(steps AS BIGINT) + 1 END AS n_values
FROM spans
