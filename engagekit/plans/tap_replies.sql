WITH {{parsed_events}},
fd AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ds) AS r FROM ev) WHERE r = 1),
taps AS (
    SELECT * FROM fd WHERE lower(event_name) = 'tap_sent' AND event_ts IS NOT NULL
      AND CAST(event_ts AS DATE) BETWEEN DATE '2025-03-24' AND DATE '2025-03-30'
      AND profile_id IS NOT NULL AND target_profile_id IS NOT NULL AND profile_id <> target_profile_id
),
rep AS (
    SELECT * FROM fd WHERE lower(event_name) IN ('tap_sent', 'chat_sent', 'chat_new_thread')
      AND profile_id IS NOT NULL AND target_profile_id IS NOT NULL AND event_ts IS NOT NULL
),
m AS (
    SELECT t.event_id, min(r.event_ts) AS first_reply
    FROM taps t JOIN rep r ON r.profile_id = t.target_profile_id AND r.target_profile_id = t.profile_id
        AND r.event_ts > t.event_ts AND r.event_ts <= t.event_ts + INTERVAL 168 HOUR
    GROUP BY 1
)
SELECT t.event_id, t.profile_id AS actor, t.target_profile_id AS target, t.event_ts AS tap_ts, t.app_category AS actor_tier,
    CASE WHEN m.first_reply IS NOT NULL THEN 1 ELSE 0 END AS replied,
    date_diff('minute', t.event_ts, m.first_reply) AS reply_minutes
FROM taps t LEFT JOIN m ON t.event_id = m.event_id
