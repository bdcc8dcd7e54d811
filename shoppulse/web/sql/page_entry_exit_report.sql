WITH paused AS (
    SELECT ip, ts, seq, split_part(url, '?', 1) AS page,
        epoch_us(ts) - epoch_us(lag(ts) OVER (PARTITION BY ip ORDER BY ts, seq)) AS pause
    FROM access_log
    WHERE ip IS NOT NULL AND url IS NOT NULL AND ts IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (pause > 1800000000) OVER (PARTITION BY ip ORDER BY ts, seq) AS visit
    FROM paused
),
trails AS (
    SELECT (min(ts) AT TIME ZONE 'UTC')::DATE AS visit_day, list(page ORDER BY ts, seq) AS trail
    FROM numbered
    GROUP BY ip, visit
)
SELECT
    visit_day,
    page,
    count(*) AS visits,
    count(*) FILTER (page = trail[1]) AS entries,
    count(*) FILTER (page = trail[-1]) AS exits,
    count(*) FILTER (list_unique(trail) = 1) AS bounces
FROM (SELECT *, unnest(list_distinct(trail)) AS page FROM trails)
GROUP BY visit_day, page
