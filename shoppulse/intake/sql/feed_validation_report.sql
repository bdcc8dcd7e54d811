WITH judged AS (
    SELECT 'behavior' AS feed, seq, reject_reason FROM parsed_behaviors
    UNION ALL SELECT 'access', seq, reject_reason FROM parsed_requests
    UNION ALL SELECT 'ad_click', seq, reject_reason FROM parsed_clicks
    UNION ALL SELECT 'login', seq, reject_reason FROM parsed_logins
    UNION ALL SELECT 'order', seq, reject_reason FROM parsed_orders
    UNION ALL SELECT 'receipt', seq, reject_reason FROM parsed_receipts
)
SELECT
    feed,
    coalesce(reject_reason, 'ok') AS outcome,
    count(*) AS line_count,
    min(seq) AS first_seq,
    count(*) / sum(count(*)) OVER (PARTITION BY feed) AS share
FROM judged
GROUP BY feed, reject_reason
