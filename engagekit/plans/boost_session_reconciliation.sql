WITH {{parsed_events}},
purch AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ds) AS r FROM ev
        WHERE lower(event_name) = 'purchase_completed' AND lower(feature) = 'boost'
          AND profile_id IS NOT NULL AND event_ts IS NOT NULL
    ) WHERE r = 1
),
m AS (
    SELECT p.event_id, s.boost_session_id
    FROM purch p JOIN boost_sessions s ON p.profile_id = s.profile_id
        AND abs(date_diff('minute', p.event_ts, s.start_time)) <= 5
)
SELECT 'purchase_without_session' AS kind, event_id AS item_id, profile_id, event_ts AS ts
FROM purch
WHERE CAST(event_ts AS DATE) BETWEEN DATE '2025-03-03' AND DATE '2025-04-13'
  AND event_id NOT IN (SELECT event_id FROM m)
UNION ALL
SELECT 'session_without_purchase', boost_session_id, profile_id, start_time
FROM boost_sessions
WHERE CAST(start_time AS DATE) BETWEEN DATE '2025-03-03' AND DATE '2025-04-13'
  AND boost_session_id NOT IN (SELECT boost_session_id FROM m)
