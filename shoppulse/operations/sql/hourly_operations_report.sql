WITH counted AS (
    SELECT 'view' AS kind, epoch(ts) AS epoch_s, user_id FROM behaviors WHERE behavior = 'pv'
    UNION ALL SELECT 'request', epoch(ts), NULL FROM access_log
    UNION ALL
    SELECT 'promotion', epoch_ms / 1000, NULL
    FROM marketing_events
    WHERE behavior IS DISTINCT FROM 'UNINSTALL'
    UNION ALL SELECT 'click', epoch(ts), NULL FROM numbered_clicks WHERE click_no <= 100
    UNION ALL SELECT 'failure', epoch(ts), NULL FROM logins WHERE event_type = 'fail'
    UNION ALL
    SELECT 'timeout', epoch(create_ts), NULL
    FROM order_milestones
    WHERE pay_ts IS NULL OR pay_ts >= create_ts + INTERVAL 900 SECOND
)
SELECT
    to_timestamp((floor(epoch_s / 3600) + 1) * 3600) AS window_end,
    count(*) FILTER (kind = 'view') AS pv,
    count(DISTINCT user_id) AS uv,
    count(*) FILTER (kind = 'request') AS requests,
    count(*) FILTER (kind = 'promotion') AS promotion_events,
    count(*) FILTER (kind = 'click') AS kept_ad_clicks,
    count(*) FILTER (kind = 'failure') AS failed_logins,
    count(*) FILTER (kind = 'timeout') AS timed_out_orders
FROM counted
WHERE epoch_s IS NOT NULL
GROUP BY window_end
