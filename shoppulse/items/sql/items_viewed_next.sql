WITH steps AS (
    SELECT user_id, item_id, lead(item_id) OVER visit AS next_item_id,
        epoch_us(lead(ts) OVER visit) - epoch_us(ts) AS pause_us
    FROM behaviors
    WHERE behavior = 'pv' AND user_id IS NOT NULL AND item_id IS NOT NULL AND ts IS NOT NULL
    WINDOW visit AS (PARTITION BY user_id ORDER BY ts, seq)
),
counts AS (
    SELECT item_id, next_item_id, count(DISTINCT user_id) AS user_count
    FROM steps
    WHERE next_item_id <> item_id AND pause_us <= 1800000000
    GROUP BY ALL
)
SELECT item_id, (row_number() OVER best_first)::INTEGER AS rank, next_item_id, user_count
FROM counts
WINDOW best_first AS (PARTITION BY item_id ORDER BY user_count DESC, next_item_id)
QUALIFY rank <= 5
