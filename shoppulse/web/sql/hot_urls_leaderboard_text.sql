WITH windowed AS (
    SELECT url, to_timestamp((floor(epoch(ts) / 5) + unnest(range(1, 121))) * 5) AS window_end
    FROM access_log
    WHERE url IS NOT NULL AND ts IS NOT NULL
),
ranking AS (
    SELECT window_end, url, count(*) AS requests,
        row_number() OVER (PARTITION BY window_end ORDER BY count(*) DESC, url) AS rank
    FROM windowed
    GROUP BY window_end, url
    QUALIFY rank <= 5
)
SELECT
    window_end,
    concat_ws(
        chr(10),
        '时间：' || strftime(window_end AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.0'),
        string_agg(concat('NO', rank, ': URL=', url, ' 访问量=', requests), chr(10) ORDER BY rank),
        repeat('=', 38)
    ) AS report
FROM ranking
GROUP BY window_end
