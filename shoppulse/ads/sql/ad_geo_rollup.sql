WITH kept AS (
    SELECT * FROM numbered_clicks WHERE click_no <= 100
),
placed AS (
    SELECT click_day, 'city' AS grain, province, city, user_id, ad_id FROM kept
    UNION ALL SELECT click_day, 'province', province, NULL, user_id, ad_id FROM kept
    UNION ALL SELECT click_day, 'total', NULL, NULL, user_id, ad_id FROM kept
),
weighed AS (
    SELECT *, count(*) OVER (PARTITION BY click_day, grain, province, city, ad_id) AS clicks_of_ad
    FROM placed
)
SELECT
    click_day, grain, province, city,
    count(*) AS click_count,
    count(DISTINCT user_id) AS user_count,
    first(ad_id ORDER BY clicks_of_ad DESC, ad_id) AS top_ad_id
FROM weighed
GROUP BY ALL
