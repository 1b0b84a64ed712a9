WITH {{parsed_events}},
firsts AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ds) AS r FROM ev
    ) WHERE r = 1
),
opens AS (
    SELECT ds, profile_id,
        CASE lower(event_name) WHEN 'viewed_me_list_viewed' THEN 'viewed_me' WHEN 'inbox_messages_viewed' THEN 'messages'
             ELSE 'taps' END AS inbox
    FROM firsts
    WHERE ds BETWEEN DATE '2025-03-24' AND DATE '2025-03-30'
      AND lower(event_name) IN ('viewed_me_list_viewed', 'inbox_taps_viewed', 'inbox_taps_tab_viewed', 'inbox_messages_viewed')
      AND EXISTS (SELECT 1 FROM active_days a WHERE a.profile_id = firsts.profile_id AND a.ds = firsts.ds
                  AND lower(a.app_category) = 'free')
)
SELECT ds, inbox, count(DISTINCT profile_id) AS n_free_profiles, count(*) AS n_opens FROM opens GROUP BY 1, 2
