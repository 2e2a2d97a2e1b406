SELECT install_date, count(*) AS n_installs, count(observed) AS n_eligible,
       count(*) FILTER (observed) AS n_observed,
       count(retention_ts) FILTER (observed) AS n_retained,
       count(retention_ts) FILTER (NOT observed) AS n_unobserved_returns
FROM (
    SELECT DISTINCT user_id, app_name, platform, puzzle_language, install_date
    FROM player_install_date
    WHERE user_id IS NOT NULL AND app_name IS NOT NULL AND platform IS NOT NULL
      AND puzzle_language IS NOT NULL AND install_date IS NOT NULL
)
NATURAL LEFT JOIN install_outcomes
GROUP BY ALL
