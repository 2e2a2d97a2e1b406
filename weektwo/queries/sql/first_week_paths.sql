WITH paths AS (
    SELECT user_id, app_name, platform, puzzle_language, install_date,
           (retention_ts IS NOT NULL)::INT AS retention_status_m,
           list(type ORDER BY ts, type) AS types
    FROM first_week_log NATURAL JOIN install_outcomes
    WHERE install_date <= '2024-04-16'
    GROUP BY ALL
),
steps AS (
    SELECT app_name, puzzle_language, retention_status_m, from_type, to_type, count(*) AS n_steps,
           count(DISTINCT (user_id, platform, install_date)) AS n_installs
    FROM (
        SELECT * EXCLUDE (types), unnest(['start'] || types) AS from_type,
               unnest(types || ['end']) AS to_type
        FROM paths
    )
    GROUP BY ALL
)
SELECT *, n_steps / sum(n_steps) OVER leaving AS share
FROM steps
WINDOW leaving AS (PARTITION BY app_name, puzzle_language, retention_status_m, from_type)
