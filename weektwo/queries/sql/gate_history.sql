WITH cohorts AS (
    SELECT app_name, puzzle_language, install_date, count(*) AS n_rows,
           round_even(count(*) FILTER ((retention_ts IS NOT NULL)::INT = retention_predict)
                      / count(*) * 10000, 0) / 10000 AS score,
           round_even(count(retention_ts) FILTER (retention_predict = 0)
                      / nullif(count(*) FILTER (retention_predict = 0), 0) * 10000, 0) / 10000
               AS right_in_predictwrong,
           coalesce(score >= 0.8 AND right_in_predictwrong <= 0.2, false) AS passed
    FROM stored_report
    WHERE retention_predict IN (0, 1)
    GROUP BY app_name, puzzle_language, install_date
), runs AS (
    SELECT *, sum(passed::INT) OVER (PARTITION BY app_name, puzzle_language
                                     ORDER BY install_date) AS run
    FROM cohorts
)
SELECT * EXCLUDE (run),
       count(*) FILTER (NOT passed) OVER (PARTITION BY app_name, puzzle_language, run
                                          ORDER BY install_date) AS failed_in_a_row
FROM runs
