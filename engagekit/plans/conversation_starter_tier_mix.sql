WITH {{parsed_events}},
fd AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ds) AS r FROM ev) WHERE r = 1),
tiers AS (
    SELECT profile_id, ds, min(lower(app_category)) AS tier FROM active_days WHERE app_category IS NOT NULL GROUP BY 1, 2
),
th AS (
    SELECT * FROM fd WHERE lower(event_name) = 'chat_new_thread' AND ds BETWEEN DATE '2025-03-24' AND DATE '2025-03-30'
      AND profile_id IS NOT NULL AND target_profile_id IS NOT NULL
)
SELECT coalesce(s.tier, 'unknown') AS starter_tier, coalesce(r.tier, 'unknown') AS receiver_tier, count(*) AS n_threads,
    count(DISTINCT (least(th.profile_id, th.target_profile_id), greatest(th.profile_id, th.target_profile_id))) AS n_pairs
FROM th LEFT JOIN tiers s ON th.profile_id = s.profile_id AND th.ds = s.ds
LEFT JOIN tiers r ON th.target_profile_id = r.profile_id AND th.ds = r.ds
GROUP BY 1, 2
