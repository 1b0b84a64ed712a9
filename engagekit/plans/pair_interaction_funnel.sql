WITH {{parsed_events}},
fd AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ds) AS r FROM ev) WHERE r = 1),
f AS (
    SELECT profile_id AS actor, target_profile_id AS target,
        min(CASE WHEN lower(event_name) = 'profile_viewed' THEN event_ts END) AS v,
        min(CASE WHEN lower(event_name) = 'tap_sent' THEN event_ts END) AS t,
        min(CASE WHEN lower(event_name) IN ('chat_sent', 'chat_new_thread') THEN event_ts END) AS c
    FROM fd
    WHERE lower(event_name) IN ('profile_viewed', 'tap_sent', 'chat_sent', 'chat_new_thread')
      AND event_ts IS NOT NULL AND CAST(event_ts AS DATE) BETWEEN DATE '2025-03-24' AND DATE '2025-03-30'
      AND profile_id IS NOT NULL AND target_profile_id IS NOT NULL AND profile_id <> target_profile_id
    GROUP BY 1, 2
)
SELECT actor, target, v AS first_view_ts, t AS first_tap_ts, c AS first_chat_ts,
    CASE WHEN c IS NOT NULL THEN 'chat' WHEN t IS NOT NULL THEN 'tap' ELSE 'view' END AS stage,
    CASE WHEN coalesce(v <= t, true) AND coalesce(t <= c, true) AND coalesce(v <= c, true) THEN 1 ELSE 0 END AS in_order
FROM f
