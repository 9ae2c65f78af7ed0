WITH tokens AS (
    SELECT strategy, symbol, timeframe, period_end, pass_no,
           unnest(string_split(params, '; ')) AS token,
           generate_subscripts(string_split(params, '; '), 1) AS token_no
    FROM sweep_passes
), texts AS (
    SELECT strategy, symbol, timeframe, period_end, pass_no, split_part(token, '=', 1) AS name,
           arg_max(token[instr(token, '=') + 1:], token_no) AS text_value
    FROM tokens WHERE instr(token, '=') > 1 GROUP BY ALL
)
SELECT *,
       CASE WHEN regexp_full_match(text_value, ' *[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)? *')
                 AND isfinite(try_cast(text_value AS DOUBLE))
            THEN text_value::DOUBLE END AS number_value
FROM texts
