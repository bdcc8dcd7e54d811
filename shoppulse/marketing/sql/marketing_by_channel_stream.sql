WITH windowed AS (
    SELECT channel, behavior, (floor(epoch_ms / 10000) + unnest(range(1, 361))) * 10 AS end_s
    FROM marketing_events
    WHERE epoch_ms IS NOT NULL AND behavior IS DISTINCT FROM 'UNINSTALL'
)
SELECT
    to_timestamp(end_s - 3600) AS window_start,
    to_timestamp(end_s) AS window_end,
    channel,
    behavior,
    count(*) AS event_count
FROM windowed
GROUP BY end_s, channel, behavior
