WITH after_view AS (
    SELECT *, count(*) FILTER (behavior = 'pv') OVER journey > 0 AS is_viewed
    FROM behaviors
    WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND category_id IS NOT NULL AND ts IS NOT NULL
    WINDOW journey AS (PARTITION BY user_id, item_id, category_id ORDER BY ts, seq)
),
after_cart AS (
    SELECT *, count(*) FILTER (behavior = 'cart') OVER journey > 0 AS is_carted
    FROM after_view
    WHERE is_viewed
    WINDOW journey AS (PARTITION BY user_id, item_id, category_id ORDER BY ts, seq)
)
SELECT
    category_id,
    count(DISTINCT (user_id, item_id)) AS viewed,
    count(DISTINCT (user_id, item_id)) FILTER (is_carted) AS carted,
    count(DISTINCT (user_id, item_id)) FILTER (is_carted AND behavior = 'buy') AS bought,
    bought / viewed AS conversion
FROM after_cart
GROUP BY category_id
