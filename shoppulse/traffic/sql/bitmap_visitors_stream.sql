WITH offsets AS (
    SELECT
        to_timestamp((floor(epoch(ts) / 3600) + 1) * 3600) AS window_end,
        list_reduce(
            list_transform(string_split(user_id::VARCHAR, ''), lambda digit: ascii(digit)::BIGINT),
            lambda hashed, code: (hashed * 61 + code) % 536870912
        ) AS bit_offset
    FROM parsed_behaviors
    WHERE reject_reason IS NULL AND behavior = 'pv'
)
SELECT window_end, count(DISTINCT bit_offset) AS uv
FROM offsets
GROUP BY window_end
