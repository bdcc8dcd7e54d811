SELECT to_timestamp((floor(epoch(ts) / 3600) + 1) * 3600) AS window_end, count(*) AS pv
FROM parsed_behaviors
WHERE reject_reason IS NULL AND behavior = 'pv'
GROUP BY ALL
