WITH ordered AS (
    SELECT *, row_number() OVER own::INT AS install_no,
           lead(install_date) OVER own AS next_install_date
    FROM install_outcomes
    WINDOW own AS (PARTITION BY user_id, app_name, platform, puzzle_language ORDER BY install_date)
)
SELECT user_id, app_name, platform, puzzle_language, install_date, install_no, next_install_date,
       (next_install_date - install_date)::INT AS gap_days, gap_days < 14 AS windows_overlap,
       retention_ts, coalesce(retention_ts >= next_install_date, false) AS return_after_reinstall
FROM ordered
WHERE next_install_date IS NOT NULL
