SELECT app_name, puzzle_language, install_date,
       row_number() OVER (PARTITION BY app_name, puzzle_language, install_date
                          ORDER BY probability, user_id, platform)::INT AS risk_rank,
       user_id, platform, probability
FROM (
    SELECT user_id, app_name, platform, puzzle_language, install_date,
           min(probability) AS probability
    FROM scored_rows GROUP BY ALL
)
WHERE probability <= 0.5
QUALIFY risk_rank <= 10
