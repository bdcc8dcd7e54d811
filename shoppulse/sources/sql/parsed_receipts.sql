-- Every receipt line with its fields and, if it is malformed, the reason.
WITH split AS (
    SELECT
        seq,
        list_transform(
            string_split(line, ','),
            lambda part: regexp_replace(part, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
        ) AS f
    FROM payment_lines
    WHERE feed = 'receipt'
),
typed AS (
    SELECT
        seq,
        coalesce(len(f), 0) AS field_count,
        f[1] AS tx_id,
        f[2] AS pay_channel,
        if(regexp_full_match(f[3], '[+-]?\d+'), try_cast(f[3] AS BIGINT), NULL) AS epoch_s
    FROM split
)
SELECT
    seq, tx_id, pay_channel,
    CASE WHEN epoch_s BETWEEN 1000000000 AND 9999999999 THEN to_timestamp(epoch_s) END AS ts,
    CASE
        WHEN field_count < 3 THEN 'too_few_fields'
        WHEN ts IS NULL THEN 'bad_time'
    END AS reject_reason
FROM typed
