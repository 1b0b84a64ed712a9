WITH {{parsed_events}},
fd AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY event_id ORDER BY ds) AS r FROM ev) WHERE r = 1),
p AS (
    SELECT event_id, profile_id, event_ts AS purchase_ts,
        CASE WHEN params_ok = 1 THEN json_extract_string(params_raw, '$.sku') END AS sku,
        CASE WHEN regexp_full_match(trim(CASE WHEN params_ok = 1 THEN json_extract_string(params_raw, '$.price_micros') END), '-?[0-9]+')
            THEN TRY_CAST(trim(json_extract_string(params_raw, '$.price_micros')) AS BIGINT) END AS price_micros
    FROM (SELECT fd.*, l.params AS params_raw FROM fd JOIN event_log l ON l.event_id = fd.event_id AND l.ds = fd.ds)
    WHERE lower(event_name) = 'purchase_completed' AND lower(feature) = 'boost'
      AND CAST(event_ts AS DATE) BETWEEN DATE '2025-03-03' AND DATE '2025-04-13'
),
pd AS (SELECT DISTINCT * FROM p),
a AS (
    SELECT target_profile_id, event_ts, lower(event_name) AS n FROM fd
    WHERE lower(event_name) IN ('profile_viewed', 'tap_sent', 'chat_sent')
      AND target_profile_id IS NOT NULL AND event_ts IS NOT NULL
),
per AS (
    SELECT pd.event_id, pd.profile_id, pd.purchase_ts, pd.sku, pd.price_micros,
        count(CASE WHEN a.n = 'profile_viewed' THEN 1 END) AS views,
        count(CASE WHEN a.n = 'tap_sent' THEN 1 END) AS taps,
        count(CASE WHEN a.n = 'chat_sent' THEN 1 END) AS chats
    FROM pd LEFT JOIN a ON a.target_profile_id = pd.profile_id
        AND a.event_ts BETWEEN pd.purchase_ts AND pd.purchase_ts + INTERVAL 60 MINUTE
    GROUP BY 1, 2, 3, 4, 5
)
SELECT CAST(purchase_ts AS DATE) AS day, sku, count(*) AS n_purchases, count(DISTINCT profile_id) AS n_buyers,
    CAST(sum(price_micros) AS DOUBLE) / 1000000.0 AS revenue, sum(views) AS views, sum(taps) AS taps, sum(chats) AS chats
FROM per GROUP BY 1, 2
