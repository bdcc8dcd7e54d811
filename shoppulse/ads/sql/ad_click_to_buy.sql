WITH kept AS (
    SELECT * FROM numbered_clicks WHERE click_no <= 100
),
credited AS (
    SELECT c.ad_id, b.user_id
    FROM behaviors b
    JOIN kept c ON c.user_id = b.user_id AND c.ts BETWEEN b.ts - INTERVAL 24 HOUR AND b.ts
    WHERE b.behavior = 'buy'
    QUALIFY row_number() OVER (PARTITION BY b.seq ORDER BY c.ts DESC, c.seq DESC) = 1
)
SELECT
    ad_id,
    count(*) AS kept_clicks,
    (SELECT count(*) FROM credited WHERE credited.ad_id = kept.ad_id) AS credited_buys,
    (SELECT count(DISTINCT user_id) FROM credited WHERE credited.ad_id = kept.ad_id) AS buyers
FROM kept
GROUP BY ad_id
