SELECT
    seq,
    'hotitems' AS topic,
    NULL::VARCHAR AS record_key,
    concat_ws(',', user_id, item_id, category_id, behavior, floor(epoch(ts))::BIGINT)
        AS record_value
FROM behaviors
WHERE COLUMNS(*) IS NOT NULL AND NOT regexp_matches(behavior, '[,\r\n]')
