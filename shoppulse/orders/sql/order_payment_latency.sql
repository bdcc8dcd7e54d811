WITH waits AS (
    SELECT
        to_timestamp((floor(epoch(create_ts) / 3600) + 1) * 3600) AS window_end,
        (floor(epoch(pay_ts)) - floor(epoch(create_ts)))::BIGINT AS wait_s
    FROM order_milestones
    WHERE create_ts IS NOT NULL
)
SELECT
    window_end,
    count(*) AS order_count,
    count(*) FILTER (wait_s < 900) AS paid_in_time,
    count(*) FILTER (wait_s >= 900) AS paid_late,
    count(*) FILTER (wait_s IS NULL) AS unpaid,
    list(wait_s ORDER BY wait_s NULLS LAST)[(count(wait_s) * 50 + 99) // 100] AS p50_wait_s,
    list(wait_s ORDER BY wait_s NULLS LAST)[(count(wait_s) * 95 + 99) // 100] AS p95_wait_s
FROM waits
GROUP BY window_end
