WITH flagged AS (
    SELECT *,
        ts > lag(ts) OVER (PARTITION BY user_id ORDER BY ts, seq) + INTERVAL 1800 SECOND AS opens
    FROM behaviors
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
),
visits AS (
    SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY ts, seq) AS visit
    FROM flagged
)
SELECT
    user_id,
    min(ts) AS first_ts,
    max(ts) AS last_ts,
    count(*) AS event_count,
    count(*) FILTER (behavior = 'pv') AS view_count,
    count(*) FILTER (behavior = 'buy') AS buy_count
FROM visits
GROUP BY user_id, visit
