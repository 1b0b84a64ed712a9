WITH {{parsed_events}},
fd AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ds) AS r FROM ev) WHERE r = 1)
SELECT target_profile_id, CAST(event_ts AS DATE) AS day,
    count(CASE WHEN lower(event_name) = 'profile_viewed' THEN 1 END) AS views,
    count(CASE WHEN lower(event_name) = 'tap_sent' THEN 1 END) AS taps,
    count(CASE WHEN lower(event_name) IN ('chat_sent', 'chat_new_thread') THEN 1 END) AS chats,
    count(CASE WHEN lower(event_name) = 'profile_favorited' THEN 1 END) AS favorites,
    count(DISTINCT profile_id) AS distinct_actors
FROM fd
WHERE lower(event_name) IN ('profile_viewed', 'tap_sent', 'chat_sent', 'chat_new_thread', 'profile_favorited')
  AND event_ts IS NOT NULL AND CAST(event_ts AS DATE) BETWEEN DATE '2025-03-24' AND DATE '2025-03-30'
  AND target_profile_id IS NOT NULL
GROUP BY 1, 2
