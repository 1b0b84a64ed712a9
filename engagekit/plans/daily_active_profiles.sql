SELECT ds, upper(country) AS country, lower(app_category) AS app_category,
    count(DISTINCT profile_id) AS n_profiles, count(DISTINCT device_id) AS n_devices, count(*) AS n_rows
FROM active_days WHERE ds BETWEEN DATE '2025-03-03' AND DATE '2025-04-13'
GROUP BY 1, 2, 3
