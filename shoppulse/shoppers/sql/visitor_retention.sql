WITH active AS (
    SELECT DISTINCT user_id, (ts AT TIME ZONE 'UTC')::DATE AS view_day
    FROM behaviors
    WHERE behavior = 'pv' AND user_id IS NOT NULL AND ts IS NOT NULL
),
cohorts AS (
    SELECT user_id, min(view_day) AS cohort_day,
        count(*) OVER (PARTITION BY cohort_day) AS cohort_size
    FROM active
    GROUP BY user_id
)
SELECT
    cohort_day,
    (view_day - cohort_day)::INTEGER AS day_offset,
    count(*) AS visitors,
    cohort_size,
    count(*) / cohort_size AS retention
FROM active
JOIN cohorts USING (user_id)
GROUP BY cohort_day, day_offset, cohort_size
