SELECT 'hotitems' AS topic, NULL::VARCHAR AS record_key, line AS record_value
FROM behavior_lines
WHERE line IS NOT NULL
