SELECT app_name, puzzle_language, install_date, count(*) FILTER (day_no <= 6) AS n_late_features,
       count(*) FILTER (day_no >= 7) AS n_late_returns,
       count(DISTINCT (user_id, platform)) AS n_installs, max(arrival) AS last_arrival
FROM (SELECT * EXCLUDE (received_ts), min(received_ts) AS arrival FROM install_events GROUP BY ALL)
WHERE (counted AND day_no BETWEEN 0 AND 6 OR day_no BETWEEN 7 AND 13)
  AND arrival >= install_date + 15
GROUP BY ALL
