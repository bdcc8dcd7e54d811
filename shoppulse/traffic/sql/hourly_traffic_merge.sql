WITH all_views AS (
    SELECT user_id, ts, false AS is_new FROM behaviors WHERE behavior = 'pv' AND ts IS NOT NULL
    UNION ALL
    SELECT user_id, ts, true FROM parsed_behaviors WHERE behavior = 'pv' AND reject_reason IS NULL
)
SELECT
    to_timestamp((floor(epoch(ts) / 3600) + 1) * 3600) AS window_end,
    count(*) AS pv,
    count(DISTINCT user_id) AS uv,
    CASE
        WHEN bool_and(is_new) THEN 'inserted'
        WHEN bool_or(is_new) THEN 'updated'
        ELSE 'unchanged'
    END AS merge_action
FROM all_views
GROUP BY window_end
