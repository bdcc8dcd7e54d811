WITH windowed AS (
    SELECT item_id, to_timestamp((floor(epoch(ts) / 5) + unnest(range(1, 721))) * 5) AS window_end
    FROM behaviors
    WHERE behavior = 'pv' AND item_id IS NOT NULL AND ts IS NOT NULL
)
SELECT
    window_end,
    (row_number() OVER (PARTITION BY window_end ORDER BY count(*) DESC, item_id))::INTEGER AS rank,
    item_id,
    count(*) AS view_count
FROM windowed
GROUP BY window_end, item_id
QUALIFY rank <= 3
