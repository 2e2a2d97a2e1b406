WITH versions AS (
    SELECT app_name, puzzle_language, install_date, model_id, count(*) AS n_rows,
           round_even(count(*) FILTER (is_right) / count(*) * 10000, 0) / 10000 AS score,
           round_even(count(*) FILTER (retention_predict_m = 0 AND NOT is_right)
                      / nullif(count(*) FILTER (retention_predict_m = 0), 0) * 10000, 0) / 10000
               AS right_in_predictwrong,
           model_version
    FROM scored_by_all JOIN saved_models USING (model_id, app_name, puzzle_language)
    WHERE saved_ts < install_date + 8
    GROUP BY ALL
)
SELECT * EXCLUDE (model_version),
       coalesce(score >= 0.8 AND right_in_predictwrong <= 0.2, false) AS passed
FROM versions
QUALIFY model_version
    = max(model_version) OVER (PARTITION BY app_name, puzzle_language, install_date)
