parsed_events AS (
    SELECT
        event_id, profile_id, "timestamp" AS event_ts, ds, event_name, app_category, os_platform,
        CASE WHEN is_obj THEN 1 ELSE 0 END AS params_ok,
        CASE WHEN is_obj THEN json_extract_string(params, '$.pii_target_profile_id') END AS target_text,
        CASE WHEN is_obj THEN json_extract_string(params, '$.feature') END AS feature,
        CASE WHEN is_obj THEN json_extract_string(params, '$.source') END AS source,
        CASE WHEN is_obj THEN json_extract_string(params, '$.type') END AS "type",
        CASE WHEN is_obj THEN json_extract_string(params, '$.boost') END AS boost,
        CASE WHEN is_obj THEN json_extract_string(params, '$.filter') END AS "filter"
    FROM (
        SELECT *, coalesce(CASE WHEN json_valid(params) THEN json_type(params) = 'OBJECT' END, false) AS is_obj
        FROM event_log
    )
),
ev AS (
    SELECT *,
        CASE WHEN regexp_full_match(trim(target_text), '-?[0-9]+') THEN TRY_CAST(trim(target_text) AS BIGINT) END
            AS target_profile_id
    FROM parsed_events
)
