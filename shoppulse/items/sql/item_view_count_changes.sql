WITH entering AS (
    SELECT item_id, (floor(epoch(ts) / 5) + 1) * 5 AS end_s
    FROM behaviors
    WHERE behavior = 'pv' AND item_id IS NOT NULL AND ts IS NOT NULL
),
steps AS (
    SELECT item_id, end_s, 1 AS step FROM entering
    UNION ALL
    SELECT item_id, end_s + 3600, -1 FROM entering
)
SELECT
    item_id,
    to_timestamp(end_s) AS window_end,
    (sum(sum(step)) OVER (PARTITION BY item_id ORDER BY end_s))::BIGINT AS view_count
FROM steps
GROUP BY item_id, end_s
HAVING sum(step) <> 0
