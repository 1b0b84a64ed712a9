WITH {{parsed_events}},
purch AS (
    SELECT * FROM ev
    WHERE ds BETWEEN DATE '2025-03-03' AND DATE '2025-03-30'
      AND lower(event_name) = 'purchase_completed' AND lower(feature) = 'boost'
      AND profile_id IS NOT NULL AND event_ts IS NOT NULL
)
SELECT p.profile_id, p.event_id, p.event_ts AS purchase_ts, s.boost_session_id, s.start_time,
    date_diff('minute', p.event_ts, s.start_time) AS lag_minutes,
    CAST(row_number() OVER (PARTITION BY p.profile_id ORDER BY s.start_time DESC, s.boost_session_id DESC, p.event_id DESC) AS INTEGER) AS recency_rank
FROM purch p JOIN boost_sessions s ON p.profile_id = s.profile_id
    AND abs(date_diff('minute', p.event_ts, s.start_time)) <= 5
