SELECT
    user_id,
    (ts AT TIME ZONE 'UTC')::DATE AS view_day,
    count(DISTINCT floor(epoch(ts) / 3600))::INTEGER AS active_hours,
    count(*) AS event_count,
    count(*) FILTER (behavior = 'pv') AS view_count,
    view_count / sum(view_count) OVER (PARTITION BY view_day) AS day_share
FROM behaviors
WHERE ts IS NOT NULL
GROUP BY user_id, view_day
QUALIFY user_id IS NOT NULL AND active_hours >= 16 AND view_count / event_count >= 0.95
