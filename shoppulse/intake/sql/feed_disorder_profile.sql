WITH arrivals AS (
    SELECT 'behaviors' AS feed, seq, ts FROM behaviors
    UNION ALL SELECT 'access_log', seq, ts FROM access_log
    UNION ALL SELECT 'ad_clicks', seq, ts FROM ad_clicks
    UNION ALL SELECT 'logins', seq, ts FROM logins
    UNION ALL SELECT 'order_events', seq, ts FROM order_events
    UNION ALL SELECT 'receipts', seq, ts FROM receipts
),
lags AS (
    SELECT
        feed,
        max(floor(epoch(ts))) OVER (PARTITION BY feed ORDER BY seq) - floor(epoch(ts)) AS lag_s
    FROM arrivals
    WHERE ts IS NOT NULL
)
SELECT
    feed,
    count(*) AS row_count,
    count(*) FILTER (lag_s > 0) AS out_of_order,
    count(*) FILTER (lag_s > 1) AS over_1s,
    count(*) FILTER (lag_s > 2) AS over_2s,
    count(*) FILTER (lag_s > 5) AS over_5s,
    count(*) FILTER (lag_s > 60) AS over_60s,
    max(lag_s)::BIGINT AS max_lag_s
FROM lags
GROUP BY feed
