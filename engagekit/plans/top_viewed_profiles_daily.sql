WITH {{parsed_events}},
fd AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ds) AS r FROM ev) WHERE r = 1),
t AS (
    SELECT CAST(event_ts AS DATE) AS day, target_profile_id, count(DISTINCT profile_id) AS n_viewers, count(*) AS n_views
    FROM fd
    WHERE lower(event_name) = 'profile_viewed' AND CAST(event_ts AS DATE) BETWEEN DATE '2025-03-24' AND DATE '2025-03-30'
      AND target_profile_id IS NOT NULL AND profile_id IS NOT NULL AND profile_id <> target_profile_id
    GROUP BY 1, 2
)
SELECT day, CAST(rk AS INTEGER) AS rank, target_profile_id, n_viewers, n_views FROM (
    SELECT *, row_number() OVER (PARTITION BY day ORDER BY n_viewers DESC, n_views DESC, target_profile_id) AS rk FROM t
) WHERE rk <= 10
