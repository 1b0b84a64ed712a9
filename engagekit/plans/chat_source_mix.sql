WITH {{parsed_events}},
fd AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ds) AS r FROM ev) WHERE r = 1)
SELECT CAST(event_ts AS DATE) AS day, lower(source) AS source, lower("type") AS "type",
    count(CASE WHEN lower(event_name) = 'chat_sent' THEN 1 END) AS chats,
    count(CASE WHEN lower(event_name) = 'chat_new_thread' THEN 1 END) AS new_threads,
    count(DISTINCT profile_id) AS n_senders
FROM fd
WHERE lower(event_name) IN ('chat_sent', 'chat_new_thread')
  AND CAST(event_ts AS DATE) BETWEEN DATE '2025-03-24' AND DATE '2025-03-30'
GROUP BY 1, 2, 3
