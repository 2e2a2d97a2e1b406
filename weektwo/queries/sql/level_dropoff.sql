WITH played AS (
    SELECT user_id, app_name, platform, puzzle_language, install_date, level,
           count(DISTINCT ts) AS plays
    FROM first_week_log
    WHERE type = 'play_level' AND level IS NOT NULL AND install_date <= '2024-04-16'
    GROUP BY ALL
)
SELECT app_name, puzzle_language, level, count(*) AS n_installs, sum(plays)::BIGINT AS n_plays,
       count(*) FILTER (level = level_max) AS n_stopped,
       count(*) FILTER (level = level_max AND retention_ts IS NULL) AS n_churned,
       n_churned / n_installs AS dropoff
FROM played NATURAL JOIN built_report
GROUP BY app_name, puzzle_language, level
