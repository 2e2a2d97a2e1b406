SELECT * REPLACE (coalesce(level, challenge_level) AS level), level AS own_level
FROM all_events
WHERE is_return AND user_id IS NOT NULL AND app_name IS NOT NULL AND platform IS NOT NULL
  AND puzzle_language IS NOT NULL AND ts IS NOT NULL
