SELECT event_date, app_name, platform,
       count(DISTINCT (user_id, puzzle_language, ts, level, coin_after)) AS n_plays,
       count(DISTINCT (user_id, puzzle_language)) AS n_players,
       count(DISTINCT (user_id, puzzle_language))
           FILTER (event_date - install_date BETWEEN 0 AND 6) AS n_first_week
FROM player_events LEFT JOIN merged_installs USING (user_id, app_name, platform, puzzle_language)
WHERE source = 'play_levels'
GROUP BY ALL
