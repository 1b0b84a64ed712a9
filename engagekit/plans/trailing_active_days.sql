WITH d AS (SELECT DISTINCT profile_id, ds FROM active_days)
SELECT a.profile_id, a.ds,
    CAST(count(DISTINCT CASE WHEN b.ds >= a.ds - INTERVAL 6 DAY THEN b.ds END) AS INTEGER) AS l7,
    CAST(count(DISTINCT b.ds) AS INTEGER) AS l28
FROM d a JOIN d b ON a.profile_id = b.profile_id AND b.ds BETWEEN a.ds - INTERVAL 27 DAY AND a.ds
GROUP BY 1, 2
