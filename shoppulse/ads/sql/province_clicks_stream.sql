WITH kept AS (
    SELECT province, ts, floor(epoch(ts) / 86400) AS day_no
    FROM parsed_clicks
    WHERE reject_reason IS NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, ad_id, day_no ORDER BY seq) <= 100
),
windowed AS (
    SELECT province, to_timestamp((floor(epoch(ts) / 5) + unnest(range(1, 721))) * 5) AS window_end
    FROM kept
)
SELECT window_end, province, count(*) AS click_count
FROM windowed
GROUP BY ALL
