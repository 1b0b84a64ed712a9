SELECT ds, CAST(date_diff('day', CAST("timestamp" AS DATE), ds) AS INTEGER) AS lag_days,
    count(*) AS n_rows, count(DISTINCT event_id) AS n_events
FROM event_log GROUP BY 1, 2
