WITH d AS (SELECT device_id, ds, count(DISTINCT profile_id) AS p FROM active_days GROUP BY 1, 2)
SELECT a.device_id, a.n_profiles, b.n_days, b.first_ds, b.last_ds, b.max_profiles_per_day
FROM (SELECT device_id, count(DISTINCT profile_id) AS n_profiles FROM active_days GROUP BY 1) a
JOIN (SELECT device_id, count(*) AS n_days, min(ds) AS first_ds, max(ds) AS last_ds, max(p) AS max_profiles_per_day
      FROM d GROUP BY 1) b ON a.device_id = b.device_id
