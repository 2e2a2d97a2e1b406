SELECT c.user_id, c.app_name, c.platform, c.puzzle_language, c.install_date,
       CASE WHEN e.user_id IS NULL THEN 'none'
            WHEN e.app_name != c.app_name THEN 'other_app'
            WHEN e.platform != c.platform THEN 'other_platform'
            WHEN left(e.puzzle_language, 2) != c.puzzle_language THEN 'other_language'
            ELSE 'language_variant' END AS relation,
       count(DISTINCT (e.app_name, e.platform, e.puzzle_language))
           FILTER (e.user_id IS NOT NULL) AS n_players,
       count(DISTINCT e.event_date) AS n_days, min(e.ts) AS first_ts
FROM built_report c
LEFT JOIN player_events e
  ON e.user_id = c.user_id AND e.event_date - c.install_date BETWEEN 7 AND 13
 AND [e.app_name, e.platform, e.puzzle_language] != [c.app_name, c.platform, c.puzzle_language]
WHERE c.retention_ts IS NULL AND c.install_date <= '2024-04-16'
GROUP BY ALL
