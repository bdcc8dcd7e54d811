WITH pairs AS (
    SELECT user_id, seq AS last_seq, lag(ts) OVER attempts AS first_fail_ts, ts AS last_fail_ts,
        event_type = 'fail' AND lag(event_type) OVER attempts = 'fail' AS both_failed
    FROM parsed_logins
    WHERE reject_reason IS NULL
    WINDOW attempts AS (PARTITION BY user_id ORDER BY ts, seq)
)
SELECT user_id, last_seq, first_fail_ts, last_fail_ts, 'login fail!' AS message
FROM pairs
WHERE both_failed AND last_fail_ts < first_fail_ts + INTERVAL 2 SECOND
