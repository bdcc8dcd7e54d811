WITH nearest AS (
    SELECT r.seq, r.ts, r.pay_channel, min(abs(epoch_us(r.ts) - epoch_us(p.ts))) AS gap_us
    FROM receipts r
    LEFT JOIN order_events p ON p.tx_id = r.tx_id AND p.tx_id <> ''
    WHERE r.ts IS NOT NULL
    GROUP BY ALL
)
SELECT
    (ts AT TIME ZONE 'UTC')::DATE AS receipt_day,
    pay_channel,
    count(*) AS receipt_count,
    count(*) FILTER (gap_us <= 5000000) AS prompt_count,
    count(*) FILTER (gap_us > 5000000) AS slow_count,
    count(*) FILTER (gap_us IS NULL) AS orphan_count
FROM nearest
GROUP BY ALL
