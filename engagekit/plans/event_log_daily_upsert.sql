SELECT event_id, profile_id, "timestamp", ds, event_name, app_category, os_platform, params
FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ds) AS r FROM event_log)
WHERE r = 1
