WITH clocked AS (
    SELECT ts, max(ts) OVER (ORDER BY seq) AS clock
    FROM access_log
    WHERE url IS NOT NULL AND ts IS NOT NULL
),
windowed AS (
    SELECT clock, to_timestamp((floor(epoch(ts) / 5) + unnest(range(1, 121))) * 5) AS window_end
    FROM clocked
),
delays AS (
    SELECT window_end, epoch(clock) - epoch(window_end) AS late_s FROM windowed
)
SELECT
    window_end,
    count(*) FILTER (late_s < 1) AS on_time,
    count(*) FILTER (late_s >= 1 AND late_s < 61) AS revising,
    count(*) FILTER (late_s >= 61) AS dropped
FROM delays
GROUP BY window_end
HAVING revising + dropped > 0
