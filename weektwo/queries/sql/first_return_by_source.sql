SELECT user_id, app_name, platform, puzzle_language, install_date, source,
       'true' AS retention_status, min(ts) AS retention_ts,
       min(ts) = min(o.retention_ts) AS is_first
FROM install_events NATURAL JOIN install_outcomes o
WHERE day_no BETWEEN 7 AND 13
GROUP BY ALL
