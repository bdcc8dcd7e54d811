SELECT
    to_timestamp((floor(epoch(ts) / 3600) + 1) * 3600) AS window_end,
    behavior,
    count(*) AS event_count,
    (sum(floor(epoch(ts))::BIGINT) // count(*))::DOUBLE AS avg_epoch_s
FROM behaviors
WHERE ts IS NOT NULL
GROUP BY ALL
