WITH clocked AS (
    SELECT url, ts, max(ts) OVER (ORDER BY seq) AS clock
    FROM parsed_requests
    WHERE reject_reason IS NULL
),
windowed AS (
    SELECT *, to_timestamp((floor(epoch(ts) / 5) + unnest(range(1, 121))) * 5) AS window_end
    FROM clocked
),
ranking AS (
    SELECT wait, window_end, url, count(*) AS requests,
        row_number() OVER (PARTITION BY wait, window_end ORDER BY count(*) DESC, url) AS rank
    FROM windowed, (VALUES (1), (61)) AS waits(wait)
    WHERE epoch(clock) < epoch(window_end) + wait
    GROUP BY wait, window_end, url
    QUALIFY rank <= 5
),
boards AS (
    SELECT wait, window_end, (SELECT epoch(max(ts)) FROM clocked) - epoch(window_end) AS age,
        concat_ws(
            chr(10),
            '时间：' || strftime(window_end AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.0'),
            string_agg(concat('NO', rank, ': URL=', url, ' 访问量=', requests), chr(10) ORDER BY rank),
            repeat('=', 38)
        ) AS board
    FROM ranking
    GROUP BY wait, window_end
)
SELECT
    window_end,
    CASE WHEN age >= 61 THEN 'final' WHEN age >= 1 THEN 'closed' ELSE 'open' END AS status,
    max(board) FILTER (wait = 1 AND age >= 1) AS first_report,
    max(board) FILTER (wait = 61) AS report
FROM boards
GROUP BY window_end, age
