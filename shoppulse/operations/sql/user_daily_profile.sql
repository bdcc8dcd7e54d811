WITH attempts AS (
    SELECT user_id, ts, event_type = 'fail' AS failed,
        failed AND lag(event_type) OVER in_order = 'fail'
            AND epoch_us(ts) - epoch_us(lag(ts) OVER in_order) < 2000000 AS warned
    FROM logins
    WHERE ts IS NOT NULL
    WINDOW in_order AS (PARTITION BY user_id ORDER BY ts, seq)
),
clicks AS (
    SELECT user_id, ts, true AS clicked, ad_id IS NOT NULL AND 101 = row_number() OVER (
        PARTITION BY user_id, ad_id, (ts AT TIME ZONE 'UTC')::DATE
    ) AS over_cap
    FROM ad_clicks
),
days AS (
    SELECT
        user_id,
        (ts AT TIME ZONE 'UTC')::DATE AS activity_day,
        count(*) FILTER (behavior = 'pv') AS view_count,
        count(*) FILTER (behavior = 'buy') AS buy_count,
        count(*) FILTER (clicked) AS click_count,
        count(*) FILTER (over_cap) AS ad_warnings,
        count(*) FILTER (failed) AS fail_count,
        count(*) FILTER (warned) AS login_warnings
    FROM (
        SELECT user_id, ts, behavior FROM behaviors
        UNION ALL BY NAME FROM clicks
        UNION ALL BY NAME FROM attempts
    )
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
    GROUP BY ALL
)
SELECT *,
    max(activity_day) FILTER (ad_warnings + login_warnings > 0)
        OVER (PARTITION BY user_id ORDER BY activity_day) AS last_warning_day
FROM days
