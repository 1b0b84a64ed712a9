WITH {{parsed_events}},
purch AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ds) AS r FROM ev
        WHERE lower(event_name) = 'purchase_completed' AND lower(feature) = 'boost'
          AND profile_id IS NOT NULL AND event_ts IS NOT NULL
    ) WHERE r = 1 AND CAST(event_ts AS DATE) BETWEEN DATE '2025-03-24' AND DATE '2025-03-30'
),
att AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ds) AS r FROM ev
        WHERE lower(event_name) IN ('profile_viewed', 'tap_sent', 'chat_sent') AND target_profile_id IS NOT NULL
    ) WHERE r = 1
)
SELECT p.event_id, p.profile_id, p.event_ts AS purchase_ts,
    count(CASE WHEN lower(a.event_name) = 'profile_viewed' AND a.event_ts >= p.event_ts THEN 1 END) AS views_during,
    count(CASE WHEN lower(a.event_name) = 'tap_sent' AND a.event_ts >= p.event_ts THEN 1 END) AS taps_during,
    count(CASE WHEN lower(a.event_name) = 'chat_sent' AND a.event_ts >= p.event_ts THEN 1 END) AS chats_during,
    count(CASE WHEN lower(a.event_name) = 'profile_viewed' AND a.event_ts < p.event_ts THEN 1 END) AS views_before,
    count(CASE WHEN lower(a.event_name) = 'tap_sent' AND a.event_ts < p.event_ts THEN 1 END) AS taps_before,
    count(CASE WHEN lower(a.event_name) = 'chat_sent' AND a.event_ts < p.event_ts THEN 1 END) AS chats_before
FROM purch p
LEFT JOIN att a ON a.target_profile_id = p.profile_id
    AND a.event_ts BETWEEN p.event_ts - INTERVAL 60 MINUTE AND p.event_ts + INTERVAL 60 MINUTE
GROUP BY 1, 2, 3
