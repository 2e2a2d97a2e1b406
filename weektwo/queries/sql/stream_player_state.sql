SELECT user_id, app_name, platform, puzzle_language, min(ts) AS first_ts, max(ts) AS last_ts,
       max(level) FILTER (type = 'play_level') AS level_max,
       last(coin_after ORDER BY ts, coin_after) FILTER (coin_after IS NOT NULL) AS coin_after,
       last(name ORDER BY ts, name) FILTER (name IS NOT NULL) AS enjoy_status
FROM player_events
WHERE source IN ('play_levels', 'coin_gains', 'coin_costs', 'sys_new_taps')
GROUP BY ALL
