SELECT user_id, item_id, lag(ts) OVER journey AS view_ts, seq AS buy_seq, ts AS buy_ts
FROM behaviors
WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND ts IS NOT NULL
WINDOW journey AS (PARTITION BY user_id, item_id ORDER BY ts, seq)
QUALIFY behavior = 'buy' AND lag(behavior) OVER journey = 'pv'
    AND buy_ts < view_ts + INTERVAL 900 SECOND
