WITH minutes AS (
    SELECT *, to_timestamp((floor(epoch(create_ts) / 60) + unnest(range(17))) * 60) AS minute_ts
    FROM order_milestones
)
SELECT minute_ts, count(*) AS open_orders, min(create_ts) AS oldest_create_ts
FROM minutes
WHERE minute_ts >= create_ts AND minute_ts < least(pay_ts, create_ts + INTERVAL 900 SECOND)
GROUP BY minute_ts
