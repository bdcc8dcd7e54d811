WITH p AS (
    SELECT *, row_number() OVER (PARTITION BY tx_id ORDER BY ts, seq) AS turn
    FROM order_events
    WHERE ts IS NOT NULL AND tx_id <> ''
),
r AS (
    SELECT *, row_number() OVER (PARTITION BY tx_id ORDER BY ts, seq) AS turn
    FROM receipts
    WHERE ts IS NOT NULL
)
SELECT
    CASE
        WHEN r.seq IS NULL THEN 'unmatched_pay'
        WHEN p.seq IS NULL THEN 'unmatched_receipt'
        ELSE 'matched'
    END AS status,
    coalesce(p.tx_id, r.tx_id) AS tx_id,
    p.seq AS pay_seq,
    r.seq AS receipt_seq,
    p.order_id,
    r.pay_channel,
    (floor(epoch(r.ts)) - floor(epoch(p.ts)))::BIGINT AS lag_s
FROM p
FULL JOIN r ON r.tx_id = p.tx_id AND r.turn = p.turn
