SELECT
    CASE
        WHEN r.seq IS NULL THEN 'unmatched_pay'
        WHEN p.seq IS NULL THEN 'unmatched_receipt'
        ELSE 'matched'
    END AS status,
    p.seq AS pay_seq,
    r.seq AS receipt_seq,
    coalesce(p.tx_id, r.tx_id) AS tx_id,
    p.order_id,
    p.ts AS pay_ts,
    r.pay_channel,
    r.ts AS receipt_ts
FROM (FROM parsed_orders WHERE reject_reason IS NULL AND tx_id IS NOT NULL) p
FULL JOIN (FROM parsed_receipts WHERE reject_reason IS NULL) r
    ON r.tx_id = p.tx_id AND epoch(r.ts) BETWEEN epoch(p.ts) - 5 AND epoch(p.ts) + 5
