WITH compared AS (
    SELECT user_id, app_name, platform, puzzle_language, install_date,
           count(s.user_id) AS n_stored, count(b.user_id) AS n_built,
           concat_ws(',',
               min(IF(s.first_nation IS DISTINCT FROM b.first_nation, 'first_nation', NULL)),
               min(IF(s.level_max IS DISTINCT FROM b.level_max, 'level_max', NULL)),
               min(IF(s.load_days IS DISTINCT FROM b.load_days, 'load_days', NULL)),
               min(IF(s.challenge_gids IS DISTINCT FROM b.challenge_gids, 'challenge_gids', NULL)),
               min(IF(s.challenge_games IS DISTINCT FROM b.challenge_games,
                      'challenge_games', NULL)),
               min(IF(s.coin_after IS DISTINCT FROM b.coin_after, 'coin_after', NULL)),
               min(IF(s.enjoy_status IS DISTINCT FROM b.enjoy_status, 'enjoy_status', NULL)),
               min(IF(s.first_iap_date IS DISTINCT FROM b.first_iap_date, 'first_iap_date', NULL)),
               min(IF(s.retention_ts IS DISTINCT FROM b.retention_ts, 'retention_ts', NULL))
           ) AS changed
    FROM stored_report s
    FULL JOIN built_report b USING (user_id, app_name, platform, puzzle_language, install_date)
    GROUP BY ALL
)
SELECT user_id, app_name, platform, puzzle_language, install_date, n_stored,
       CASE WHEN n_stored = 0 THEN 'missing' WHEN n_built = 0 THEN 'orphan'
            WHEN changed = '' THEN 'same' ELSE 'differs' END AS status,
       IF(status = 'differs', changed, NULL) AS changed_columns
FROM compared
WHERE install_date IN (SELECT install_date FROM stored_report)
  AND install_date IN (SELECT install_date FROM built_report)
