WITH {{parsed_events}},
fd AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ds) AS r FROM ev) WHERE r = 1)
SELECT profile_id, CAST(event_ts AS DATE) AS day,
    count(CASE WHEN lower(event_name) = 'viewed_me_list_viewed' THEN 1 END) AS list_views,
    count(CASE WHEN lower(event_name) = 'viewed_me_profile_clicked' THEN 1 END) AS clicks,
    count(CASE WHEN lower(event_name) = 'viewed_me_profile_clicked' AND lower(boost) = 'true' THEN 1 END) AS boosted_clicks
FROM fd
WHERE lower(event_name) IN ('viewed_me_list_viewed', 'viewed_me_profile_clicked') AND profile_id IS NOT NULL
  AND event_ts IS NOT NULL AND CAST(event_ts AS DATE) BETWEEN DATE '2025-03-24' AND DATE '2025-03-30'
GROUP BY 1, 2
