WITH order_lines AS (
    SELECT * FROM parsed_orders WHERE reject_reason IS NULL
)
SELECT
    c.order_id,
    c.seq AS create_seq,
    c.ts AS create_ts,
    min(p.ts) AS pay_ts,
    if(min(p.ts) IS NULL, 'timeout', 'payed successfully') AS message
FROM order_lines c
LEFT JOIN order_lines p
    ON p.order_id = c.order_id AND p.event_type = 'pay'
    AND (p.ts, p.seq) > (c.ts, c.seq) AND p.ts < c.ts + INTERVAL 900 SECOND
WHERE c.event_type = 'create'
GROUP BY c.order_id, c.seq, c.ts
