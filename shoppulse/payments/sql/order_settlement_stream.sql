WITH confirmed AS (
    SELECT o.order_id, o.create_ts, o.pay_ts, min(r.ts) AS receipt_ts
    FROM order_milestones o
    LEFT JOIN receipts r
        ON r.tx_id = o.tx_id AND r.tx_id <> ''
        AND r.ts BETWEEN o.pay_ts - INTERVAL 5 SECOND AND o.pay_ts + INTERVAL 5 SECOND
    WHERE o.create_ts IS NOT NULL
    GROUP BY ALL
)
SELECT
    *,
    CASE
        WHEN pay_ts IS NULL THEN 'unpaid'
        WHEN pay_ts >= create_ts + INTERVAL 900 SECOND THEN 'paid_late'
        WHEN receipt_ts IS NULL THEN 'unconfirmed'
        ELSE 'settled'
    END AS status
FROM confirmed
