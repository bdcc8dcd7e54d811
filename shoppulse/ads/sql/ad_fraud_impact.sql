WITH clicks AS (
    SELECT *, max(click_no) OVER (PARTITION BY user_id, ad_id, click_day) > 100 AS blacklisted
    FROM numbered_clicks
)
SELECT
    ad_id,
    click_day,
    count(*) AS raw_clicks,
    count(*) FILTER (click_no <= 100) AS kept_clicks,
    count(*) FILTER (NOT blacklisted) AS clean_clicks,
    count(*) FILTER (click_no = 101) AS blacklisted_users,
    count(*) FILTER (click_no > 100) / count(*) AS dropped_share
FROM clicks
GROUP BY ad_id, click_day
