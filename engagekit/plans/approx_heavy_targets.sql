WITH {{parsed_events}},
fd AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ds) AS r FROM ev) WHERE r = 1),
v AS (SELECT target_profile_id FROM fd WHERE lower(event_name) = 'profile_viewed' AND target_profile_id IS NOT NULL),
c AS (SELECT target_profile_id, count(*) AS n FROM v GROUP BY 1)
SELECT target_profile_id, CAST(n AS DOUBLE) AS est_views FROM c WHERE n >= 0.001 * (SELECT count(*) FROM v)
