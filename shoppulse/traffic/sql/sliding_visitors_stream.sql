WITH windowed AS (
    SELECT
        user_id,
        to_timestamp((floor(epoch(ts) / 300) + unnest(range(1, 13))) * 300) AS window_end
    FROM behaviors
    WHERE behavior = 'pv' AND ts IS NOT NULL
)
SELECT window_end, count(*) AS pv, count(DISTINCT user_id) AS uv
FROM windowed
GROUP BY window_end
