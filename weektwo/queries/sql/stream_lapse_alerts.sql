WITH days AS (
    SELECT DISTINCT user_id, app_name, platform, puzzle_language, event_date
    FROM player_events
    WHERE source = 'play_levels' AND event_date BETWEEN '2024-03-01' AND '2024-04-30'
)
SELECT user_id, app_name, platform, puzzle_language, d.event_date AS last_active_date,
       d.event_date + 8 AS alert_date,
       min(other.event_date) FILTER (other.event_date > d.event_date) AS return_date
FROM days d JOIN days other USING (user_id, app_name, platform, puzzle_language)
WHERE d.event_date + 7 < '2024-05-01'
GROUP BY ALL
HAVING NOT bool_or(other.event_date - d.event_date BETWEEN 1 AND 7)
