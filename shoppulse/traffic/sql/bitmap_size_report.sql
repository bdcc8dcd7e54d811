WITH offsets AS (
    SELECT
        bits,
        floor(epoch(ts) / 3600) AS hour_no,
        user_id,
        list_reduce(
            list_transform(string_split(user_id::VARCHAR, ''), lambda digit: ascii(digit)::BIGINT),
            lambda hashed, code: (hashed * 61 + code) % bits
        ) AS bit_offset
    FROM (SELECT *, 1::BIGINT << unnest([13, 17, 21, 25, 29]) AS bits FROM behaviors)
    WHERE behavior = 'pv' AND user_id IS NOT NULL AND ts IS NOT NULL
),
hours AS (
    SELECT bits, count(DISTINCT user_id) AS users, users - count(DISTINCT bit_offset) AS lost
    FROM offsets
    GROUP BY bits, hour_no
)
SELECT
    bits,
    sum(users)::BIGINT AS visitors,
    sum(lost)::BIGINT AS lost_visitors,
    max(lost / users) AS worst_lost_share
FROM hours
GROUP BY bits
