WITH clocked AS (
    SELECT item_id, behavior, ts, max(ts) OVER (ORDER BY seq) AS clock, max(ts) OVER () AS newest
    FROM parsed_behaviors
    WHERE reject_reason IS NULL
),
windowed AS (
    SELECT *, to_timestamp((floor(epoch(ts) / 5) + unnest(range(1, 721))) * 5) AS window_end
    FROM clocked
    WHERE behavior = 'pv'
),
ranking AS (
    SELECT window_end, newest, item_id, count(*) AS views,
        row_number() OVER (PARTITION BY window_end ORDER BY count(*) DESC, item_id) AS rank
    FROM windowed
    WHERE clock < window_end
    GROUP BY window_end, newest, item_id
    QUALIFY rank <= 3
)
SELECT
    window_end,
    if(window_end <= newest, 'closed', 'open') AS status,
    concat_ws(
        chr(10),
        '时间：' || strftime(window_end AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.0'),
        string_agg(concat('No', rank, ': 商品ID=', item_id, ' 浏览量=', views), chr(10) ORDER BY rank),
        repeat('=', 39)
    ) AS report
FROM ranking
GROUP BY window_end, newest
