SELECT user_id, app_name, platform, puzzle_language, install_date,
       min(first_nation) AS first_nation, min(first_iap_date) AS first_iap_date,
       count(*) AS n_records, count(DISTINCT (first_nation, first_iap_date)) > 1 AS conflicting
FROM player_install_date
WHERE bias = 'true' AND platform IN ('googleplay', 'ios') AND length(puzzle_language) <= 2
  AND user_id IS NOT NULL AND app_name IS NOT NULL AND install_date IS NOT NULL
GROUP BY ALL
