WITH {{parsed_events}},
fd AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ds) AS r FROM ev) WHERE r = 1),
e AS (
    SELECT profile_id, target_profile_id,
        CASE lower(event_name) WHEN 'profile_viewed' THEN 'views' WHEN 'tap_sent' THEN 'taps' WHEN 'chat_sent' THEN 'chats'
            WHEN 'chat_new_thread' THEN 'chats' WHEN 'profile_favorited' THEN 'favorites' WHEN 'profile_blocked' THEN 'blocks' END AS kind
    FROM fd
    WHERE lower(event_name) IN ('profile_viewed', 'tap_sent', 'chat_sent', 'chat_new_thread', 'profile_favorited', 'profile_blocked')
      AND event_ts IS NOT NULL AND CAST(event_ts AS DATE) BETWEEN DATE '2025-03-24' AND DATE '2025-03-30'
),
u AS (
    SELECT profile_id AS p, 'sent_' || kind AS c FROM e WHERE profile_id IS NOT NULL
    UNION ALL
    SELECT target_profile_id, 'recv_' || kind FROM e WHERE target_profile_id IS NOT NULL
)
SELECT p AS profile_id,
    count(CASE WHEN c = 'sent_views' THEN 1 END) AS sent_views, count(CASE WHEN c = 'sent_taps' THEN 1 END) AS sent_taps,
    count(CASE WHEN c = 'sent_chats' THEN 1 END) AS sent_chats, count(CASE WHEN c = 'sent_favorites' THEN 1 END) AS sent_favorites,
    count(CASE WHEN c = 'sent_blocks' THEN 1 END) AS sent_blocks,
    count(CASE WHEN c = 'recv_views' THEN 1 END) AS recv_views, count(CASE WHEN c = 'recv_taps' THEN 1 END) AS recv_taps,
    count(CASE WHEN c = 'recv_chats' THEN 1 END) AS recv_chats, count(CASE WHEN c = 'recv_favorites' THEN 1 END) AS recv_favorites,
    count(CASE WHEN c = 'recv_blocks' THEN 1 END) AS recv_blocks
FROM u GROUP BY 1
