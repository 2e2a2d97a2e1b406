WITH lives AS (
    SELECT user_id, app_name, platform, puzzle_language, install_date,
           max(day_no) AS lifetime_days, max(event_date) <= '2024-04-23' AS churned
    FROM install_events
    WHERE day_no >= 0 AND event_date <= '2024-04-30'
    GROUP BY ALL
), steps AS (
    SELECT app_name, puzzle_language, d.lifetime_days, count(*) AS n_at_risk,
           count(*) FILTER (l.lifetime_days = d.lifetime_days AND churned) AS n_churned,
           count(*) FILTER (l.lifetime_days = d.lifetime_days AND NOT churned) AS n_censored
    FROM (SELECT DISTINCT app_name, puzzle_language, lifetime_days FROM lives) d
    JOIN lives l USING (app_name, puzzle_language)
    WHERE l.lifetime_days >= d.lifetime_days
    GROUP BY ALL
)
SELECT *, product(1 - n_churned / n_at_risk)
              OVER (PARTITION BY app_name, puzzle_language ORDER BY lifetime_days) AS survival
FROM steps
