-- Every behavior line with its fields and, if it is malformed, the reason.
WITH split AS (
    SELECT
        seq,
        list_transform(
            string_split(line, ','),
            lambda part: regexp_replace(part, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
        ) AS f
    FROM behavior_lines
),
typed AS (
    SELECT
        seq,
        coalesce(len(f), 0) AS field_count,
        if(regexp_full_match(f[1], '[+-]?\d+'), try_cast(f[1] AS BIGINT), NULL) AS user_id,
        if(regexp_full_match(f[2], '[+-]?\d+'), try_cast(f[2] AS BIGINT), NULL) AS item_id,
        if(regexp_full_match(f[3], '[+-]?\d+'), try_cast(f[3] AS INTEGER), NULL) AS category_id,
        f[4] AS behavior,
        if(regexp_full_match(f[5], '[+-]?\d+'), try_cast(f[5] AS BIGINT), NULL) AS epoch_s
    FROM split
)
SELECT
    seq, user_id, item_id, category_id, behavior,
    CASE WHEN epoch_s BETWEEN 1000000000 AND 9999999999 THEN to_timestamp(epoch_s) END AS ts,
    CASE
        WHEN field_count < 5 THEN 'too_few_fields'
        WHEN user_id IS NULL OR item_id IS NULL OR category_id IS NULL THEN 'bad_number'
        WHEN ts IS NULL THEN 'bad_time'
    END AS reject_reason
FROM typed
