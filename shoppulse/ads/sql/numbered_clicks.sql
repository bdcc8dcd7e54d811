-- The stored clicks, numbered in arrival order within their user, ad and day.
SELECT
    *,
    (ts AT TIME ZONE 'UTC')::DATE AS click_day,
    (row_number() OVER (PARTITION BY user_id, ad_id, click_day ORDER BY seq))::INTEGER AS click_no
FROM ad_clicks
WHERE user_id IS NOT NULL AND ad_id IS NOT NULL AND ts IS NOT NULL
