WITH lines AS (
    SELECT 'order' AS feed, * FROM parsed_orders
    UNION ALL BY NAME
    SELECT 'receipt' AS feed, * FROM parsed_receipts
),
clocked AS (
    SELECT *,
        max(ts) FILTER (feed = 'order') OVER (ORDER BY seq) AS order_clock,
        max(ts) FILTER (feed = 'receipt') OVER (ORDER BY seq) AS receipt_clock
    FROM lines
    WHERE reject_reason IS NULL
),
marked AS (
    SELECT *,
        CASE WHEN order_clock IS NOT NULL AND receipt_clock IS NOT NULL
            THEN least(order_clock, receipt_clock) - INTERVAL 7200 SECONDS
        END AS watermark
    FROM clocked
),
timely AS (
    SELECT * FROM marked WHERE watermark IS NULL OR ts >= watermark
),
first_creates AS (
    SELECT * FROM timely
    WHERE event_type = 'create'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY ts, seq) = 1
),
alerts AS (
    SELECT 'unpaid_order' AS kind, seq, order_id, tx_id, ts + INTERVAL 900 SECONDS AS deadline_ts
    FROM first_creates c
    WHERE NOT EXISTS (
        FROM timely p
        WHERE p.order_id = c.order_id AND p.event_type = 'pay' AND epoch(p.ts) < epoch(c.ts) + 900
    )
    UNION ALL
    SELECT if(feed = 'order', 'unconfirmed_payment', 'unexplained_receipt'),
        seq, order_id, tx_id, ts + INTERVAL 5 SECONDS
    FROM timely a
    WHERE (feed = 'receipt' OR tx_id <> '') AND NOT EXISTS (
        FROM timely b
        WHERE b.feed <> a.feed AND b.tx_id = a.tx_id AND abs(epoch(b.ts) - epoch(a.ts)) <= 5
    )
)
SELECT kind, seq, order_id, coalesce(tx_id, '') AS tx_id, deadline_ts,
    (SELECT min(m.seq) FROM marked m WHERE m.watermark > deadline_ts) AS raised_seq
FROM alerts
