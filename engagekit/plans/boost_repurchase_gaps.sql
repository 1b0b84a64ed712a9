WITH {{parsed_events}},
firsts AS (
    SELECT * FROM (
        SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ds) AS r FROM ev
        WHERE lower(event_name) = 'purchase_completed' AND lower(feature) = 'boost'
          AND profile_id IS NOT NULL AND event_ts IS NOT NULL
    ) WHERE r = 1
),
num AS (
    SELECT event_id, profile_id, event_ts,
        row_number() OVER (PARTITION BY profile_id ORDER BY event_ts, event_id) AS seq,
        count(*) OVER (PARTITION BY profile_id) AS n,
        lead(event_id) OVER (PARTITION BY profile_id ORDER BY event_ts, event_id) AS next_event_id,
        lead(event_ts) OVER (PARTITION BY profile_id ORDER BY event_ts, event_id) AS next_ts
    FROM firsts
)
SELECT event_id, profile_id, event_ts AS purchase_ts, CAST(seq AS INTEGER) AS purchase_seq, n AS n_purchases,
    next_event_id, date_diff('minute', event_ts, next_ts) AS gap_minutes
FROM num
