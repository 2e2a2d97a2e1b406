SELECT user_id, app_name, platform, puzzle_language, install_date,
       count(*) FILTER (counted AND day_no BETWEEN 0 AND 6) > 0 AS observed,
       min(ts) FILTER (day_no BETWEEN 7 AND 13) AS retention_ts,
       min(received_ts) FILTER (day_no BETWEEN 7 AND 13) AS return_received_ts
FROM merged_installs
LEFT JOIN install_events USING (user_id, app_name, platform, puzzle_language, install_date)
GROUP BY ALL
