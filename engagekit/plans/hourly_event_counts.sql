WITH f AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ds) AS r FROM event_log) WHERE r = 1)
SELECT date_trunc('hour', "timestamp") AS hour, lower(event_name) AS event_name, count(*) AS n_events,
    count(DISTINCT profile_id) AS n_profiles
FROM f
WHERE "timestamp" IS NOT NULL AND CAST("timestamp" AS DATE) BETWEEN DATE '2025-03-03' AND DATE '2025-04-13'
GROUP BY 1, 2
