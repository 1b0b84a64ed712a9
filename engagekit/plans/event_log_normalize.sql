WITH {{parsed_events}}
SELECT event_id, profile_id, event_ts, ds, event_name, app_category, os_platform, params_ok, target_text,
    target_profile_id, feature, source, "type", boost, "filter"
FROM ev
