WITH d AS (
    SELECT profile_id, ds, min(lower(app_category)) AS tier FROM active_days
    WHERE app_category IS NOT NULL GROUP BY 1, 2
),
s AS (
    SELECT *, lag(tier) OVER (PARTITION BY profile_id ORDER BY ds) AS prev FROM d
),
v AS (SELECT profile_id, tier, ds FROM s WHERE prev IS NULL OR prev <> tier)
SELECT profile_id, tier, ds AS valid_from,
    CAST(lead(ds) OVER (PARTITION BY profile_id ORDER BY ds) - INTERVAL 1 DAY AS DATE) AS valid_to,
    CASE WHEN lead(ds) OVER (PARTITION BY profile_id ORDER BY ds) IS NULL THEN 1 ELSE 0 END AS is_current
FROM v
