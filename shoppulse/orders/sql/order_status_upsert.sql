WITH all_events AS (
    SELECT order_id, event_type, ts, true AS is_old FROM order_events
    UNION ALL
    SELECT order_id, event_type, ts, false FROM parsed_orders WHERE reject_reason IS NULL
),
earliest AS (
    SELECT
        order_id,
        min(ts) FILTER (event_type = 'create') AS create_ts,
        min(ts) FILTER (event_type = 'pay') AS pay_ts,
        min(ts) FILTER (event_type = 'create' AND is_old) AS old_create_ts,
        min(ts) FILTER (event_type = 'pay' AND is_old) AS old_pay_ts
    FROM all_events
    WHERE order_id IS NOT NULL AND ts IS NOT NULL AND event_type IN ('create', 'pay')
    GROUP BY order_id
)
SELECT
    order_id,
    create_ts,
    pay_ts,
    CASE
        WHEN create_ts IS NULL THEN 'already payed but not found create log'
        WHEN pay_ts IS NULL THEN 'order timeout'
        WHEN pay_ts < create_ts + INTERVAL 900 SECOND THEN 'payed successfully'
        ELSE 'payed but already timeout'
    END AS message,
    CASE
        WHEN old_create_ts IS NULL AND old_pay_ts IS NULL THEN NULL
        WHEN old_create_ts IS NULL THEN 'already payed but not found create log'
        WHEN old_pay_ts IS NULL THEN 'order timeout'
        WHEN old_pay_ts < old_create_ts + INTERVAL 900 SECOND THEN 'payed successfully'
        ELSE 'payed but already timeout'
    END AS previous_message
FROM earliest
