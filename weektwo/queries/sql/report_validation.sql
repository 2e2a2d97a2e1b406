WITH checked AS (
    SELECT app_name, puzzle_language,
           [load_days + challenge_gids + challenge_games IS NULL,
            load_days < 1 OR load_days > 7,
            challenge_gids > challenge_games,
            retention_ts < install_date + 7 OR retention_ts >= install_date + 14,
            count(*) OVER own > 1,
            count(DISTINCT r) OVER own > 1] AS verdicts
    FROM stored_report r
    WINDOW own AS (PARTITION BY user_id, app_name, platform, puzzle_language, install_date)
)
SELECT app_name, puzzle_language, rule, count(*) AS n_rows, count(*) FILTER (broken) AS n_broken
FROM (SELECT *, unnest(verdicts) AS broken,
             unnest(['null_count', 'load_days_range', 'challenge_order', 'return_outside_window',
                     'repeated_install', 'conflicting_install']) AS rule
      FROM checked)
GROUP BY ALL
