WITH attempts AS (
    SELECT *, {'seq': seq, 'ts': ts, 'event_type': event_type} AS attempt
    FROM logins
    WHERE user_id IS NOT NULL AND ts IS NOT NULL
),
pairs AS (
    SELECT *, lag(attempt) OVER (PARTITION BY user_id ORDER BY seq) AS earlier, true AS arrival
    FROM attempts
    UNION ALL
    SELECT *, lag(attempt) OVER (PARTITION BY user_id ORDER BY ts, seq), false
    FROM attempts
)
SELECT
    user_id,
    earlier.seq AS first_seq,
    seq AS last_seq,
    earlier.ts AS first_fail_ts,
    ts AS last_fail_ts,
    bool_or(arrival) AS by_arrival,
    bool_or(NOT arrival) AS by_event_time
FROM pairs
WHERE event_type = 'fail' AND earlier.event_type = 'fail' AND ts < earlier.ts + INTERVAL 2 SECOND
GROUP BY ALL
