SELECT min(seq) AS seq, user_id, item_id, category_id, behavior, ts
FROM behaviors
WHERE ts IS NOT NULL
GROUP BY ALL
