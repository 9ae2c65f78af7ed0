WITH positions AS (
    SELECT strategy, f.event_time AS began, c.event_time AS ended, f.lots
    FROM (
        SELECT * FROM order_events WHERE event_type IN ('buy', 'sell')
        QUALIFY row_number() OVER (PARTITION BY run_id, order_no ORDER BY event_no) = 1
    ) f
    LEFT JOIN closings c USING (run_id, order_no)
    JOIN test_runs USING (run_id)
    WHERE ended IS NULL OR ended > began
), exposure AS (
    SELECT t.strategy, t.instant, count(*) AS n_open, sum(p.lots) AS lots,
           count(*) FILTER (p.began = t.instant) AS n_started
    FROM (SELECT DISTINCT strategy, began AS instant FROM positions) t
    JOIN positions p ON p.strategy = t.strategy
        AND p.began <= t.instant AND t.instant < coalesce(p.ended, 'infinity')
    GROUP BY ALL
)
SELECT strategy, sum(n_started)::BIGINT AS n_positions, max(n_open) AS peak_positions,
       first(instant ORDER BY n_open DESC, instant) AS peak_time, max(lots) AS peak_lots
FROM exposure GROUP BY strategy
