WITH {{parsed_events}},
fd AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ds) AS r FROM ev) WHERE r = 1),
b AS (
    SELECT * FROM fd WHERE lower(event_name) = 'profile_blocked' AND event_ts IS NOT NULL
      AND CAST(event_ts AS DATE) BETWEEN DATE '2025-03-24' AND DATE '2025-03-30'
      AND profile_id IS NOT NULL AND target_profile_id IS NOT NULL
),
c AS (
    SELECT * FROM fd WHERE lower(event_name) IN ('profile_viewed', 'tap_sent', 'chat_sent', 'chat_new_thread')
      AND profile_id IS NOT NULL AND target_profile_id IS NOT NULL AND event_ts IS NOT NULL
)
SELECT b.event_id, b.profile_id AS blocker, b.target_profile_id AS blocked, b.event_ts AS block_ts,
    max(CASE WHEN lower(c.event_name) = 'profile_viewed' THEN 1 ELSE 0 END) AS had_view,
    max(CASE WHEN lower(c.event_name) = 'tap_sent' THEN 1 ELSE 0 END) AS had_tap,
    max(CASE WHEN lower(c.event_name) IN ('chat_sent', 'chat_new_thread') THEN 1 ELSE 0 END) AS had_chat
FROM b LEFT JOIN c ON least(c.profile_id, c.target_profile_id) = least(b.profile_id, b.target_profile_id)
    AND greatest(c.profile_id, c.target_profile_id) = greatest(b.profile_id, b.target_profile_id)
    AND c.event_ts BETWEEN b.event_ts - INTERVAL 168 HOUR AND b.event_ts
GROUP BY 1, 2, 3, 4
