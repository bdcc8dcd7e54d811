SELECT
    order_id,
    min(ts) FILTER (event_type = 'create') AS create_ts,
    min(ts) FILTER (event_type = 'pay') AS pay_ts,
    CASE
        WHEN create_ts IS NULL THEN 'already payed but not found create log'
        WHEN pay_ts IS NULL THEN 'order timeout'
        WHEN pay_ts < create_ts + INTERVAL 900 SECOND THEN 'payed successfully'
        ELSE 'payed but already timeout'
    END AS message
FROM parsed_orders
WHERE reject_reason IS NULL AND event_type IN ('create', 'pay')
GROUP BY order_id
