SELECT event_id, count(*) AS n_copies, count(DISTINCT ds) AS n_ds, min(ds) AS first_ds, max(ds) AS last_ds,
    min(event_name) AS event_name
FROM event_log GROUP BY 1 HAVING count(*) > 1
