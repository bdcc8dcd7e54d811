WITH hourly AS (
    SELECT *, to_timestamp((floor(epoch_ms / 3600000) + 1) * 3600) AS window_end
    FROM marketing_events
    WHERE epoch_ms IS NOT NULL AND behavior IS DISTINCT FROM 'UNINSTALL'
)
SELECT
    window_end,
    ['channel_behavior', 'channel', 'behavior', 'total'][grouping(channel, behavior) + 1] AS grain,
    channel,
    behavior,
    count(*) AS event_count,
    count(DISTINCT user_id) AS user_count
FROM hourly
GROUP BY window_end, CUBE (channel, behavior)
