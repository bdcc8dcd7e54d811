SELECT
    order_id,
    CASE
        WHEN create_ts IS NULL THEN NULL
        WHEN EXISTS (
            FROM order_events p
            WHERE p.order_id = o.order_id AND p.event_type = 'pay'
                AND (p.ts, p.seq) > (o.create_ts, o.create_seq)
                AND p.ts < o.create_ts + INTERVAL 900 SECOND
        ) THEN 'payed successfully'
        ELSE 'timeout'
    END AS pattern_message,
    CASE
        WHEN create_ts IS NULL THEN 'already payed but not found create log'
        WHEN pay_ts IS NULL THEN 'order timeout'
        WHEN pay_ts < create_ts + INTERVAL 900 SECOND THEN 'payed successfully'
        ELSE 'payed but already timeout'
    END AS match_message,
    CASE
        WHEN first_event = 'pay' THEN NULL
        WHEN pay_ts <= create_ts + INTERVAL 900 SECOND THEN 'order payed successfully'
        ELSE 'order timeout'
    END AS deadline_message
FROM order_milestones o
