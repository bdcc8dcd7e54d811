WITH sides AS (
    SELECT tx_id, ts, true AS is_pay, true AS is_old FROM order_events
    UNION ALL SELECT tx_id, ts, false, true FROM receipts
    UNION ALL SELECT tx_id, ts, true, false FROM parsed_orders WHERE reject_reason IS NULL
    UNION ALL SELECT tx_id, ts, false, false FROM parsed_receipts WHERE reject_reason IS NULL
),
transactions AS (
    SELECT
        tx_id,
        count(DISTINCT is_pay) FILTER (is_old) = 1 AS was_open,
        count(DISTINCT is_pay) = 1 AS is_open,
        min(ts) FILTER (is_pay) AS pay_ts,
        min(ts) FILTER (NOT is_pay) AS receipt_ts
    FROM sides
    WHERE ts IS NOT NULL AND tx_id <> ''
    GROUP BY tx_id
)
SELECT
    tx_id,
    CASE
        WHEN NOT is_open THEN 'cleared'
        WHEN was_open THEN 'still_open'
        ELSE 'new_open'
    END AS status,
    pay_ts,
    receipt_ts
FROM transactions
WHERE was_open OR is_open
