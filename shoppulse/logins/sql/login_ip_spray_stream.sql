WITH windowed AS (
    SELECT *, to_timestamp((floor(epoch(ts) / 300) + unnest(range(1, 3))) * 300) AS window_end
    FROM logins
    WHERE user_id IS NOT NULL AND ts IS NOT NULL AND ip <> ''
)
SELECT
    window_end,
    ip,
    count(DISTINCT user_id) FILTER (event_type = 'fail') AS failed_users,
    count(*) FILTER (event_type = 'fail') AS fail_count,
    count(*) FILTER (event_type = 'success') AS success_count
FROM windowed
GROUP BY window_end, ip
HAVING failed_users >= 10
