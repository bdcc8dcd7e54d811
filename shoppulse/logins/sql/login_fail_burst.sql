WITH RECURSIVE attempts AS MATERIALIZED (
    SELECT user_id, seq, ts, event_type IS NOT DISTINCT FROM 'fail' AS failed,
        row_number() OVER in_order AS turn,
        coalesce(lag(event_type) OVER in_order = 'fail', false) AS follows_failure
    FROM logins
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
    WINDOW in_order AS (PARTITION BY user_id ORDER BY ts, seq)
),
walk AS (
    SELECT user_id, turn, ts, seq AS first_seq, ts AS first_fail_ts
    FROM attempts
    WHERE failed AND NOT follows_failure
    UNION ALL
    SELECT a.user_id, a.turn, a.ts,
        if(a.ts <= w.first_fail_ts + INTERVAL 2 SECOND, w.first_seq, a.seq),
        if(a.ts <= w.first_fail_ts + INTERVAL 2 SECOND, w.first_fail_ts, a.ts)
    FROM walk w
    JOIN attempts a ON a.user_id = w.user_id AND a.turn = w.turn + 1 AND a.failed
),
bursts AS (
    SELECT user_id, first_seq, first_fail_ts,
        max(ts) AS last_fail_ts, count(*) AS fail_count, max(turn) AS last_turn
    FROM walk
    GROUP BY ALL
)
SELECT
    b.* EXCLUDE (last_turn),
    format('login fail in 2 seconds for {} times.', fail_count) AS message
FROM bursts b
ANTI JOIN attempts a
    ON a.user_id = b.user_id AND a.turn = b.last_turn + 1
    AND a.ts <= b.first_fail_ts + INTERVAL 2 SECOND
WHERE fail_count >= 2
