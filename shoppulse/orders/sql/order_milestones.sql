-- The first create and the first pay of every stored order that has either.
SELECT
    order_id,
    min(ts) FILTER (event_type = 'create') AS create_ts,
    first(seq ORDER BY ts, seq) FILTER (event_type = 'create') AS create_seq,
    min(ts) FILTER (event_type = 'pay') AS pay_ts,
    first(tx_id ORDER BY ts, seq) FILTER (event_type = 'pay') AS tx_id,
    first(event_type ORDER BY ts, seq) AS first_event
FROM order_events
WHERE order_id IS NOT NULL AND ts IS NOT NULL AND event_type IN ('create', 'pay')
GROUP BY order_id
