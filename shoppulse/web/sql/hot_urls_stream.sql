WITH clocked AS (
    SELECT url, ts,
        max(ts) OVER (ORDER BY seq ROWS UNBOUNDED PRECEDING EXCLUDE CURRENT ROW) AS clock
    FROM parsed_requests
    WHERE reject_reason IS NULL
),
windowed AS (
    SELECT url, clock,
        to_timestamp((floor(epoch(ts) / 5) + unnest(range(1, 121))) * 5) AS window_end
    FROM clocked
)
SELECT
    window_end,
    (row_number() OVER (PARTITION BY window_end ORDER BY count(*) DESC, url))::INTEGER AS rank,
    url,
    count(*) AS view_count
FROM windowed
WHERE clock IS NULL OR epoch(clock) < epoch(window_end) + 61
GROUP BY window_end, url
QUALIFY rank <= 5
