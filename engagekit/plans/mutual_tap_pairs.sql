WITH {{parsed_events}},
fd AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ds) AS r FROM ev) WHERE r = 1),
t AS (
    SELECT profile_id AS a, target_profile_id AS b, min(event_ts) AS f, count(*) AS n FROM fd
    WHERE lower(event_name) = 'tap_sent' AND event_ts IS NOT NULL
      AND CAST(event_ts AS DATE) BETWEEN DATE '2025-03-24' AND DATE '2025-03-30'
      AND profile_id IS NOT NULL AND target_profile_id IS NOT NULL AND profile_id <> target_profile_id
    GROUP BY 1, 2
)
SELECT x.a AS profile_a, x.b AS profile_b, x.f AS first_tap_a, y.f AS first_tap_b, x.n + y.n AS n_taps,
    abs(date_diff('minute', x.f, y.f)) AS gap_minutes
FROM t x JOIN t y ON x.a = y.b AND x.b = y.a WHERE x.a < x.b
