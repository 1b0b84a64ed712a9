WITH {{parsed_events}},
rep AS (SELECT event_id, count(*) AS c FROM event_log GROUP BY 1),
e AS (
    SELECT ev.*, rep.c, pe.is_obj_flag
    FROM ev
    LEFT JOIN rep ON ev.event_id IS NOT DISTINCT FROM rep.event_id
    CROSS JOIN (SELECT 1 AS is_obj_flag) pe
),
ad AS (SELECT *, count(*) OVER (PARTITION BY profile_id, ds, device_id, country, app_category, os_platform) AS c FROM active_days),
prim AS (SELECT profile_id, count(*) AS np FROM media WHERE isprimary = 1 GROUP BY 1)
SELECT 'event_log' AS table_name, r.rule, (SELECT count(*) FROM event_log) AS n_rows, r.n_bad FROM (
    SELECT 'event_id_repeated' AS rule, count(CASE WHEN c > 1 THEN 1 END) AS n_bad FROM e
    UNION ALL SELECT 'profile_id_null', count(CASE WHEN profile_id IS NULL THEN 1 END) FROM e
    UNION ALL SELECT 'timestamp_null', count(CASE WHEN event_ts IS NULL THEN 1 END) FROM e
    UNION ALL SELECT 'params_not_object', count(CASE WHEN params_ok = 0 THEN 1 END) FROM e
    UNION ALL SELECT 'ds_not_event_date', count(CASE WHEN event_ts IS NOT NULL AND CAST(event_ts AS DATE) <> ds THEN 1 END) FROM e
    UNION ALL SELECT 'event_name_not_lower', count(CASE WHEN event_name <> lower(event_name) THEN 1 END) FROM e
    UNION ALL SELECT 'target_not_integer', count(CASE WHEN target_text IS NOT NULL AND target_profile_id IS NULL THEN 1 END) FROM e
) r
UNION ALL
SELECT 'active_days', r.rule, (SELECT count(*) FROM active_days), r.n_bad FROM (
    SELECT 'row_repeated' AS rule, count(CASE WHEN c > 1 THEN 1 END) AS n_bad FROM ad
    UNION ALL SELECT 'country_not_upper', count(CASE WHEN country IS NOT NULL AND NOT regexp_full_match(country, '[A-Z]{3}') THEN 1 END) FROM ad
    UNION ALL SELECT 'country_null', count(CASE WHEN country IS NULL THEN 1 END) FROM ad
) r
UNION ALL
SELECT 'boost_sessions', r.rule, (SELECT count(*) FROM boost_sessions), r.n_bad FROM (
    SELECT 'end_null' AS rule, count(CASE WHEN end_time IS NULL THEN 1 END) AS n_bad FROM boost_sessions
    UNION ALL SELECT 'end_before_start', count(CASE WHEN end_time < start_time THEN 1 END) FROM boost_sessions
    UNION ALL SELECT 'count_null', count(CASE WHEN views_count IS NULL OR taps_count IS NULL OR chats_count IS NULL THEN 1 END) FROM boost_sessions
) r
UNION ALL
SELECT 'media', 'extra_primary', (SELECT count(*) FROM media),
    (SELECT count(*) FROM media m JOIN prim p ON m.profile_id = p.profile_id WHERE m.isprimary = 1 AND p.np > 1)
UNION ALL
SELECT 'secondary_images', 'position_null', (SELECT count(*) FROM secondary_images),
    (SELECT count(*) FROM secondary_images WHERE position IS NULL)
UNION ALL
SELECT 'profile_days', 'displayname_null', (SELECT count(*) FROM profile_days),
    (SELECT count(*) FROM profile_days WHERE displayname IS NULL)
