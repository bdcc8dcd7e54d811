WITH clicks AS (
    SELECT user_id, ad_id, ts, true AS is_old FROM numbered_clicks
    UNION ALL
    SELECT user_id, ad_id, ts, false FROM parsed_clicks WHERE reject_reason IS NULL
),
days_over_cap AS (
    SELECT user_id, ad_id, (ts AT TIME ZONE 'UTC')::DATE AS click_day,
        count(*) AS clicks, count(*) FILTER (is_old) AS old_clicks
    FROM clicks
    GROUP BY ALL
    HAVING count(*) > 100
)
SELECT
    user_id,
    ad_id,
    count(*) AS days_over,
    min(click_day) AS first_day,
    max(click_day) AS last_day,
    sum(clicks - 100)::BIGINT AS dropped_clicks,
    max(old_clicks) <= 100 AS is_new
FROM days_over_cap
GROUP BY user_id, ad_id
