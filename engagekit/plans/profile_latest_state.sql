WITH span AS (SELECT profile_id, min(ds) AS first_ds, max(ds) AS last_ds, count(DISTINCT device_id) AS n_devices
              FROM active_days GROUP BY 1),
lastrows AS (SELECT a.* FROM active_days a JOIN span s ON a.profile_id = s.profile_id AND a.ds = s.last_ds),
cc AS (SELECT profile_id, upper(country) AS c, count(*) AS n FROM lastrows WHERE country IS NOT NULL GROUP BY 1, 2),
cm AS (SELECT profile_id, c FROM (SELECT *, row_number() OVER (PARTITION BY profile_id ORDER BY n DESC, c) AS r FROM cc) WHERE r = 1),
la AS (SELECT profile_id, min(lower(app_category)) AS tier, min(lower(os_platform)) AS os_platform FROM lastrows GROUP BY 1)
SELECT s.profile_id, s.first_ds, s.last_ds, cm.c AS country, la.tier, la.os_platform, s.n_devices
FROM span s LEFT JOIN cm ON s.profile_id = cm.profile_id LEFT JOIN la ON s.profile_id = la.profile_id
