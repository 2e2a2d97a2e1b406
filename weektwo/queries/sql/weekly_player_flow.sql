WITH presence AS (
    SELECT user_id, app_name, platform, puzzle_language, week_start,
           bool_or(event_date BETWEEN week_start AND week_start + 6) AS this_week,
           bool_or(event_date BETWEEN week_start - 7 AND week_start - 1) AS last_week,
           bool_or(event_date < week_start) AS ever_before
    FROM (SELECT *, DATE '2024-02-26' + 7 * unnest(range(10))::INT AS week_start
          FROM player_events WHERE event_date BETWEEN '2024-03-01' AND '2024-04-30')
    GROUP BY ALL
)
SELECT app_name, week_start, count(*) FILTER (this_week) AS n_active,
       count(*) FILTER (this_week AND NOT ever_before) AS n_new,
       count(*) FILTER (this_week AND last_week) AS n_kept,
       count(*) FILTER (this_week AND ever_before AND NOT last_week) AS n_returned,
       count(*) FILTER (last_week AND NOT this_week) AS n_lost
FROM presence
GROUP BY ALL
