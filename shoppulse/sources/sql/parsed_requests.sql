-- Every web server line with its fields and, if it is malformed, the reason.
WITH split AS (
    SELECT
        seq,
        list_transform(
            string_split(line, ' '),
            lambda part: regexp_replace(part, '^[\x00-\x20]+|[\x00-\x20]+$', '', 'g')
        ) AS f
    FROM access_lines
),
typed AS (
    SELECT
        seq,
        coalesce(len(f), 0) AS field_count,
        f[1] AS ip,
        f[2] AS user_id,
        f[6] AS method,
        f[7] AS url,
        CASE WHEN regexp_full_match(f[4], '\d\d/\d\d/\d{4}:([01]\d|2[0-3]):[0-5]\d:[0-5]\d')
            THEN epoch(try_strptime(f[4], '%d/%m/%Y:%H:%M:%S'))::BIGINT
        END AS epoch_s
    FROM split
)
SELECT
    seq, ip, user_id, method, url,
    CASE WHEN epoch_s BETWEEN 1000000000 AND 9999999999 THEN to_timestamp(epoch_s) END AS ts,
    CASE
        WHEN field_count < 7 THEN 'too_few_fields'
        WHEN ts IS NULL THEN 'bad_time'
    END AS reject_reason
FROM typed
