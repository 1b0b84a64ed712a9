WITH {{parsed_events}},
purch AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ds) AS r FROM ev
        WHERE lower(event_name) = 'purchase_completed' AND lower(feature) = 'boost' AND event_ts IS NOT NULL
    ) WHERE r = 1 AND CAST(event_ts AS DATE) BETWEEN DATE '2025-03-03' AND DATE '2025-04-13'
)
SELECT CAST(event_ts AS DATE) AS day, lower(app_category) AS app_category, lower(os_platform) AS os_platform,
    count(DISTINCT event_id) AS n_purchases, count(DISTINCT profile_id) AS n_buyers
FROM purch GROUP BY 1, 2, 3
