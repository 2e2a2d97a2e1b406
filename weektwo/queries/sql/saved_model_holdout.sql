SELECT model_id,
       count(*) FILTER (install_date BETWEEN train_end - 55 AND train_end) AS n_train,
       count(*) FILTER (install_date > train_end) AS n_test,
       avg(is_right::INT) FILTER (install_date BETWEEN train_end - 55 AND train_end)
           AS all_train_score,
       avg(is_right::INT) FILTER (install_date > train_end) AS all_test_score,
       abs(all_train_score - all_test_score) AS all_score_diff
FROM saved_models LEFT JOIN scored_by_all USING (model_id)
GROUP BY model_id
