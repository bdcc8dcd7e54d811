-- Every login line with its fields and, if it is malformed, the reason.
WITH split AS (
    SELECT
        seq,
        list_transform(
            string_split(line, ','),
            lambda part: regexp_replace(part, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
        ) AS f
    FROM login_lines
),
typed AS (
    SELECT
        seq,
        coalesce(len(f), 0) AS field_count,
        if(regexp_full_match(f[1], '[+-]?\d+'), try_cast(f[1] AS BIGINT), NULL) AS user_id,
        f[2] AS ip,
        f[3] AS event_type,
        if(regexp_full_match(f[4], '[+-]?\d+'), try_cast(f[4] AS BIGINT), NULL) AS epoch_s
    FROM split
)
SELECT
    seq, user_id, ip, event_type,
    CASE WHEN epoch_s BETWEEN 1000000000 AND 9999999999 THEN to_timestamp(epoch_s) END AS ts,
    CASE
        WHEN field_count < 4 THEN 'too_few_fields'
        WHEN user_id IS NULL THEN 'bad_number'
        WHEN ts IS NULL THEN 'bad_time'
    END AS reject_reason
FROM typed
