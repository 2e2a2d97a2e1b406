WITH times AS (
    SELECT DISTINCT user_id, app_name, platform, puzzle_language, install_date, ts
    FROM first_week_log
), starts AS (
    SELECT *, IF(ts <= lag(ts) OVER own + INTERVAL 30 MINUTE, NULL, ts) AS opening
    FROM times
    WINDOW own AS (PARTITION BY user_id, app_name, platform, puzzle_language, install_date
                   ORDER BY ts)
), sessions AS (
    SELECT user_id, app_name, platform, puzzle_language, install_date, began,
           epoch_us(max(ts)) - epoch_us(min(ts)) AS micros
    FROM (SELECT *, max(opening) OVER (PARTITION BY user_id, app_name, platform, puzzle_language,
                                       install_date ORDER BY ts) AS began
          FROM starts)
    GROUP BY ALL
)
SELECT user_id, app_name, platform, puzzle_language, install_date, count(*) AS n_sessions,
       sum(micros)::BIGINT AS total_micros, max(micros) AS longest_micros,
       list(began ORDER BY began)[2] AS second_session_ts,
       (retention_ts IS NOT NULL)::INT AS retention_status_m
FROM sessions NATURAL JOIN install_outcomes
GROUP BY ALL
