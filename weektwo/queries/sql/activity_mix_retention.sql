WITH mixes AS (
    SELECT user_id, app_name, platform, puzzle_language, install_date,
           string_agg(DISTINCT source, '+' ORDER BY source) AS mix,
           (retention_ts IS NOT NULL)::INT AS retained
    FROM install_events NATURAL JOIN install_outcomes
    WHERE counted AND day_no BETWEEN 0 AND 6 AND install_date <= '2024-04-16'
    GROUP BY ALL
)
SELECT app_name, puzzle_language, mix, count(*) AS n_installs, sum(retained)::BIGINT AS n_retained,
       avg(retained) AS retained_share, avg(retained) / nullif(min(overall), 0) AS lift
FROM (SELECT *, avg(retained) OVER (PARTITION BY app_name, puzzle_language) AS overall FROM mixes)
GROUP BY ALL
