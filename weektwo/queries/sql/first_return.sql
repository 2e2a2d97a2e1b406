SELECT user_id, app_name, platform, puzzle_language, install_date, 'true' AS retention_status,
       retention_ts
FROM install_outcomes
WHERE retention_ts IS NOT NULL
