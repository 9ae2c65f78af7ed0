WITH legs AS (
    SELECT run_id, order_no,
           last(event_type ORDER BY event_no) = 'delete' AS deleted,
           coalesce(last(balance ORDER BY event_no) FILTER (balance IS NOT NULL), 0) AS balance
    FROM order_events GROUP BY ALL
)
SELECT legs.run_id, legs.order_no, legs.deleted, kept.balance
FROM legs
ASOF LEFT JOIN (SELECT * FROM legs WHERE NOT deleted) kept
    ON legs.run_id = kept.run_id AND legs.order_no >= kept.order_no
