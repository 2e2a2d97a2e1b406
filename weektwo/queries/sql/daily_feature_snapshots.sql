SELECT user_id, app_name, platform, puzzle_language, install_date, snapshot::INT AS day_no,
       max(level) FILTER (type = 'play_level') AS level_max,
       count(DISTINCT ts::DATE) AS load_days,
       count(DISTINCT challenge_date) AS challenge_gids,
       count(challenge_date) AS challenge_games,
       last(coin_after ORDER BY ts, coin_after) FILTER (coin_after IS NOT NULL) AS coin_after,
       last(name ORDER BY ts, name) FILTER (name IS NOT NULL) AS enjoy_status
FROM (SELECT *, unnest(range(ts::DATE - install_date, 7)) AS snapshot FROM first_week_log)
GROUP BY ALL
