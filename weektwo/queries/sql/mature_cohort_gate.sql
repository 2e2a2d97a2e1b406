SELECT app_name, puzzle_language, install_date, model_id,
       count(*) FILTER (retention_status_m = 0 AND retention_predict_m = 0) AS tn,
       count(*) FILTER (retention_status_m = 0 AND retention_predict_m = 1) AS fp,
       count(*) FILTER (retention_status_m = 1 AND retention_predict_m = 0) AS fn,
       count(*) FILTER (retention_status_m = 1 AND retention_predict_m = 1) AS tp,
       round_even((tn + tp) / count(*) * 10000, 0) / 10000 AS score,
       round_even(fn / nullif(tn + fn, 0) * 10000, 0) / 10000 AS right_in_predictwrong,
       coalesce(score >= 0.8 AND right_in_predictwrong <= 0.2, false) AS passed
FROM scored_build
WHERE install_date <= '2024-04-16' AND model_id IS NOT NULL
GROUP BY app_name, puzzle_language, install_date, model_id
