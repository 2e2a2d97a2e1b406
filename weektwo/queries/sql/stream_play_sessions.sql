WITH plays AS (
    SELECT DISTINCT * EXCLUDE (received_ts) FROM player_events WHERE source = 'play_levels'
), starts AS (
    SELECT *, IF(ts <= lag(ts) OVER own + INTERVAL 30 MINUTE, NULL, ts) AS opening
    FROM plays
    WINDOW own AS (PARTITION BY user_id, app_name, platform, puzzle_language ORDER BY ts)
)
SELECT user_id, app_name, platform, puzzle_language, session_start, max(ts) AS session_end,
       count(*) AS n_plays, max(level) AS level_max
FROM (SELECT *, max(opening) OVER (PARTITION BY user_id, app_name, platform, puzzle_language
                                   ORDER BY ts) AS session_start
      FROM starts)
GROUP BY ALL
