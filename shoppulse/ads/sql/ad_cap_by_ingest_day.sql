SELECT
    user_id,
    ad_id,
    (ingest_ts AT TIME ZONE 'UTC')::DATE AS ingest_day,
    count(*) AS click_count,
    count(*) - 100 AS dropped_clicks,
    list(seq ORDER BY seq)[101] AS warning_seq,
    list(ingest_ts ORDER BY seq)[101] AS warned_at
FROM ad_clicks
WHERE user_id IS NOT NULL AND ad_id IS NOT NULL
GROUP BY ALL
HAVING count(*) > 100
