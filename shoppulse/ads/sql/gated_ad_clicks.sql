WITH clocked AS (
    SELECT *, (max(ingest_ts) OVER (ORDER BY seq) AT TIME ZONE 'UTC')::DATE AS clock_day
    FROM ad_clicks
),
counted AS (
    SELECT *, row_number() OVER (PARTITION BY user_id, ad_id, clock_day ORDER BY seq) AS click_no
    FROM clocked
)
SELECT
    seq, user_id, ad_id, province, city, ts, clock_day,
    CASE
        WHEN user_id IS NULL OR ad_id IS NULL THEN 'invalid'
        WHEN click_no <= 100 THEN 'passed'
        WHEN click_no = 101 THEN 'warned'
        ELSE 'blocked'
    END AS verdict,
    if(verdict = 'warned', 'Click over 100 times today.', NULL) AS message
FROM counted
