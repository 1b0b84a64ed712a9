WITH s AS (
    SELECT *,
        row_number() OVER (PARTITION BY profile_id ORDER BY start_time DESC, boost_session_id DESC) AS rl,
        count(*) OVER (PARTITION BY profile_id) AS n
    FROM boost_sessions
    WHERE CAST(start_time AS DATE) >= DATE '2025-03-24' AND CAST(end_time AS DATE) <= DATE '2025-03-30'
)
SELECT profile_id, count(*) AS n_sessions, max(start_time) AS latest_start,
    avg(views_count) AS views_avg, avg(taps_count) AS taps_avg, avg(chats_count) AS chats_avg,
    avg(CASE WHEN rl > 1 OR n = 1 THEN views_count END) AS views_hist,
    avg(CASE WHEN rl > 1 OR n = 1 THEN taps_count END) AS taps_hist,
    avg(CASE WHEN rl > 1 OR n = 1 THEN chats_count END) AS chats_hist
FROM s GROUP BY 1
