WITH clocked AS (
    SELECT
        behavior,
        to_timestamp((floor(epoch(ts) / 3600) + 1) * 3600) AS window_end,
        max(ts) OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW) AS clock
    FROM behaviors
    WHERE ts IS NOT NULL
)
SELECT
    window_end,
    count(*) FILTER (clock IS NULL OR clock < window_end) AS pv,
    count(*) FILTER (clock >= window_end) AS dropped_views
FROM clocked
WHERE behavior = 'pv'
GROUP BY window_end
