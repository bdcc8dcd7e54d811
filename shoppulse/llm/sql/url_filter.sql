WITH site_rules(verdict, host, path) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'),
           ('block', 'example.com', '/de/'), ('allow', 'org', '/fr/')
), parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
), by_site AS (
    SELECT page_id, p.host, p.path, r.host || r.path AS rule, r.verdict
    FROM parts p
    LEFT JOIN site_rules r ON ends_with('.' || p.host, '.' || r.host) AND starts_with(p.path, r.path)
    QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(r.host || r.path) DESC) = 1
)
SELECT page_id, host, path, rule,
       coalesce(verdict, CASE
           WHEN regexp_matches(path, '/(login|cart|checkout)(/|$)|/(wp-admin|cgi-bin)/')
             OR regexp_matches(path, '\.(exe|zip|iso|jpg|png|gif|mp[^/]|css|js)$') THEN 'block'
           ELSE 'allow'
       END) AS verdict
FROM by_site
