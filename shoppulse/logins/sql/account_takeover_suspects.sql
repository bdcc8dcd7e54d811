WITH attempts AS (
    SELECT *, row_number() OVER in_order AS turn, lag(ts) OVER in_order AS previous_ts
    FROM logins
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
    WINDOW in_order AS (PARTITION BY user_id ORDER BY ts, seq)
),
run_ends AS (
    SELECT *, turn - lag(turn, 1, 0) OVER (PARTITION BY user_id ORDER BY turn) - 1 AS fail_count
    FROM attempts
    WHERE event_type IS DISTINCT FROM 'fail'
)
SELECT
    user_id, seq AS login_seq, ts AS login_ts, ip, fail_count,
    CASE WHEN ip IS NOT NULL THEN NOT EXISTS (
        FROM attempts a
        WHERE a.user_id = s.user_id AND a.ip = s.ip AND a.event_type = 'success' AND a.turn < s.turn
    ) END AS new_ip,
    (
        SELECT count(*)
        FROM behaviors b
        WHERE b.user_id = s.user_id AND b.behavior = 'buy'
            AND b.ts >= s.ts AND b.ts < s.ts + INTERVAL 24 HOUR
    ) AS buys_after
FROM run_ends s
WHERE event_type = 'success' AND fail_count >= 5 AND ts <= previous_ts + INTERVAL 600 SECOND
