WITH per_install AS (
    SELECT user_id, app_name, platform, puzzle_language, install_date, window_days,
           count(DISTINCT event_date) FILTER (counted AND day_no BETWEEN 0 AND window_days - 1)
               AS load_days,
           count(*) FILTER (day_no BETWEEN window_days AND 2 * window_days - 1) AS n_returns
    FROM (SELECT *, unnest([1, 3, 7, 14]) AS window_days FROM merged_installs)
    LEFT JOIN install_events USING (user_id, app_name, platform, puzzle_language, install_date)
    WHERE install_date <= '2024-04-02'
    GROUP BY ALL
)
SELECT app_name, puzzle_language, window_days, count(*) AS n_installs,
       count(*) FILTER (load_days > 0) AS n_observed,
       count(*) FILTER (load_days > 0 AND n_returns > 0) AS n_retained,
       n_retained / nullif(n_observed, 0) AS retained_share,
       sum(load_days) / nullif(n_observed, 0) AS mean_load_days
FROM per_install
GROUP BY app_name, puzzle_language, window_days
