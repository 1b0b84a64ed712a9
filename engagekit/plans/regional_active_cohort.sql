WITH q AS (
    SELECT * FROM active_days
    WHERE ds BETWEEN DATE '2025-03-03' AND DATE '2025-03-30' AND lower(country) IN ('aus', 'nzl')
),
pc AS (SELECT profile_id, os_platform AS v, count(*) AS c FROM q WHERE os_platform IS NOT NULL GROUP BY 1, 2),
m AS (
    SELECT profile_id, v FROM (
        SELECT *, row_number() OVER (PARTITION BY profile_id ORDER BY c DESC, v) AS r FROM pc
    ) WHERE r = 1
)
SELECT d.profile_id, m.v AS os_platform, d.n_days
FROM (SELECT profile_id, count(DISTINCT ds) AS n_days FROM q GROUP BY 1) d
LEFT JOIN m ON d.profile_id = m.profile_id
