SELECT
    max_clicks,
    count(*) FILTER (click_no = max_clicks + 1) AS warnings,
    count(DISTINCT user_id) FILTER (click_no > max_clicks) AS blacklisted_users,
    count(*) FILTER (click_no > max_clicks) AS dropped_clicks,
    dropped_clicks / count(*) AS dropped_share
FROM (SELECT *, unnest([3, 10, 30, 100, 300]) AS max_clicks FROM numbered_clicks)
GROUP BY max_clicks
