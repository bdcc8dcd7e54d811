WITH installs AS (
    SELECT user_id, min(epoch_ms) AS install_ms
    FROM marketing_events
    WHERE behavior = 'INSTALL' AND epoch_ms IS NOT NULL
        AND user_id NOT IN ('', '00000000-0000-0000-0000-000000000000')
    GROUP BY user_id
)
SELECT
    i.user_id,
    i.install_ms,
    c.epoch_ms AS click_ms,
    c.channel,
    EXISTS (
        FROM marketing_events u
        WHERE u.user_id = i.user_id AND u.behavior = 'UNINSTALL'
            AND u.epoch_ms BETWEEN i.install_ms AND i.install_ms + 86400000
    ) AS uninstalled
FROM installs i
LEFT JOIN marketing_events c
    ON c.user_id = i.user_id AND c.behavior = 'CLICK' AND c.channel IS NOT NULL
    AND c.epoch_ms BETWEEN i.install_ms - 86400000 AND i.install_ms
QUALIFY row_number() OVER (PARTITION BY i.user_id ORDER BY c.epoch_ms DESC, c.channel) = 1
