WITH lines AS (
    SELECT file_name[:-5] AS strategy,
           unnest(string_split(body, chr(10))) AS line,
           generate_subscripts(string_split(body, chr(10)), 1) AS line_no
    FROM set_files WHERE file_name LIKE '%.set'
)
SELECT strategy,
       (row_number() OVER (PARTITION BY strategy ORDER BY min(line_no)) - 1)::INTEGER AS position,
       split_part(line, ',', 1) AS name
FROM lines WHERE regexp_matches(line, ',F=1[\s\pZ]*$')
GROUP BY strategy, name
