SELECT event_name, count(*) AS n_rows, count(DISTINCT event_id) AS n_events, count(DISTINCT profile_id) AS n_profiles,
    lower(event_name) AS canonical, CASE WHEN event_name = lower(event_name) THEN 1 ELSE 0 END AS is_canonical,
    min("timestamp") AS first_ts, max("timestamp") AS last_ts
FROM event_log GROUP BY 1
