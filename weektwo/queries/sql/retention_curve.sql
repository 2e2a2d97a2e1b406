SELECT app_name, puzzle_language, install_date, day_no, count(*) AS n_installs,
       count(active) AS n_active, count(active) / count(*) AS active_share
FROM (SELECT *, unnest(range(31))::INT AS day_no FROM merged_installs)
NATURAL LEFT JOIN (
    SELECT DISTINCT user_id, app_name, platform, puzzle_language, install_date, day_no,
           true AS active
    FROM install_events
)
WHERE install_date + day_no <= '2024-04-30'
GROUP BY ALL
