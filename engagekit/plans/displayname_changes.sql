WITH r AS (SELECT DISTINCT profile_id, ds, displayname FROM profile_days),
l AS (
    SELECT profile_id, ds, lag(displayname) OVER (PARTITION BY profile_id ORDER BY ds) AS old_name,
        displayname AS new_name, row_number() OVER (PARTITION BY profile_id ORDER BY ds) AS n
    FROM r
)
SELECT profile_id, ds, old_name, new_name,
    CASE WHEN old_name IS NULL THEN 'set' WHEN new_name IS NULL THEN 'cleared' ELSE 'renamed' END AS change_kind
FROM l WHERE n > 1 AND old_name IS DISTINCT FROM new_name
