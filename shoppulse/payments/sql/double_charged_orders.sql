WITH transactions AS (
    SELECT *,
        tx_id IN (SELECT tx_id FROM receipts) AS has_receipt,
        count(DISTINCT order_id) FILTER (event_type = 'pay') OVER (PARTITION BY tx_id) > 1 AS shared
    FROM order_events
    WHERE order_id IS NOT NULL AND tx_id <> ''
)
SELECT
    order_id,
    count(DISTINCT tx_id) FILTER (event_type = 'pay') AS charges,
    count(DISTINCT tx_id) FILTER (event_type = 'pay' AND has_receipt AND NOT shared)
        AS confirmed_charges,
    count(DISTINCT tx_id) FILTER (event_type = 'pay' AND shared) AS unverifiable_charges,
    count(DISTINCT tx_id) FILTER (event_type = 'refund') AS refunds,
    greatest(confirmed_charges - 1 - refunds, 0) AS refunds_owed
FROM transactions
GROUP BY order_id
HAVING charges > 1
