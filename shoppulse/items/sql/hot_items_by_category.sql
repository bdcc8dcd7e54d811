WITH counts AS (
    SELECT to_timestamp((floor(epoch(ts) / 3600) + 1) * 3600) AS window_end,
        category_id, item_id, count(*) AS view_count
    FROM behaviors
    WHERE behavior = 'pv' AND item_id IS NOT NULL AND category_id IS NOT NULL AND ts IS NOT NULL
    GROUP BY ALL
)
SELECT window_end, category_id, (row_number() OVER best_first)::INTEGER AS rank, item_id, view_count
FROM counts
WINDOW best_first AS (PARTITION BY window_end, category_id ORDER BY view_count DESC, item_id)
QUALIFY rank <= 3
