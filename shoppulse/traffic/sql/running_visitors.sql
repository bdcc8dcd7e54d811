WITH offsets AS (
    SELECT
        seq,
        to_timestamp((floor(epoch(ts) / 3600) + 1) * 3600) AS window_end,
        list_reduce(
            list_transform(string_split(user_id::VARCHAR, ''), lambda digit: ascii(digit)::BIGINT),
            lambda hashed, code: (hashed * 61 + code) % 536870912
        ) AS bit_offset
    FROM behaviors
    WHERE behavior = 'pv' AND user_id IS NOT NULL AND ts IS NOT NULL
)
SELECT *, count(DISTINCT bit_offset) OVER (PARTITION BY window_end ORDER BY seq) AS running_uv
FROM offsets
