SELECT app_name, puzzle_language, least(10 * leaf_retained // leaf_rows, 9)::INT AS bin,
       count(*) AS n_rows, avg(probability) AS mean_probability,
       avg(retention_status_m) AS retained_share,
       avg((probability - retention_status_m) ** 2) AS brier
FROM scored_rows
GROUP BY ALL
