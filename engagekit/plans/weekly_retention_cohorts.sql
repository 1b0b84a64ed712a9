WITH w AS (SELECT DISTINCT profile_id, CAST(date_trunc('week', ds) AS DATE) AS week FROM active_days),
f AS (SELECT profile_id, min(week) AS cohort_week FROM w GROUP BY 1),
sizes AS (SELECT cohort_week, count(*) AS cohort_size FROM f GROUP BY 1),
lastw AS (SELECT max(week) AS lw FROM w),
grid AS (
    SELECT s.cohort_week, CAST(o.off AS INTEGER) AS week_offset, s.cohort_size
    FROM sizes s, lastw, range(0, 1000) o(off)
    WHERE o.off <= date_diff('day', s.cohort_week, lastw.lw) / 7
),
act AS (
    SELECT f.cohort_week, CAST(date_diff('day', f.cohort_week, w.week) / 7 AS INTEGER) AS week_offset,
        count(*) AS n_active
    FROM w JOIN f ON w.profile_id = f.profile_id GROUP BY 1, 2
)
SELECT g.cohort_week, g.week_offset, g.cohort_size, coalesce(a.n_active, 0) AS n_active,
    coalesce(a.n_active, 0) / g.cohort_size AS retention
FROM grid g LEFT JOIN act a ON g.cohort_week = a.cohort_week AND g.week_offset = a.week_offset
