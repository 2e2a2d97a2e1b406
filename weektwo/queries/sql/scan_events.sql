SELECT user_id, app_name, platform, puzzle_language, ts, source, counted AS is_counted
FROM player_events
WHERE platform IN ('googleplay', 'ios') AND length(puzzle_language) <= 2
  AND event_date BETWEEN '2024-03-01' AND DATE '2024-04-30' + 13
