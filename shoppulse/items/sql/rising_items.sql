WITH counts AS (
    SELECT to_timestamp((floor(epoch(ts) / 3600) + 1) * 3600) AS window_end, item_id, count(*) AS n
    FROM behaviors
    WHERE behavior = 'pv' AND item_id IS NOT NULL AND ts IS NOT NULL
    GROUP BY ALL
),
gains AS (
    SELECT c.window_end, c.item_id, c.n AS view_count, coalesce(p.n, 0) AS previous_count,
        view_count - previous_count AS gain
    FROM counts c
    LEFT JOIN counts p ON p.item_id = c.item_id AND p.window_end = c.window_end - INTERVAL 1 HOUR
)
SELECT
    window_end,
    (row_number() OVER (PARTITION BY window_end ORDER BY gain DESC, item_id))::INTEGER AS rank,
    item_id, view_count, previous_count, gain
FROM gains
WHERE gain > 0
QUALIFY rank <= 10
