SELECT
    window_end,
    concat_ws(
        chr(10),
        '时间：' || strftime(window_end AT TIME ZONE 'UTC', '%Y-%m-%d %H:%M:%S.0'),
        string_agg(
            format('No{}: 商品ID={} 浏览量={}', rank, item_id, view_count), chr(10) ORDER BY rank
        ),
        repeat('=', 39)
    ) AS report
FROM hot_items_backfill
GROUP BY window_end
