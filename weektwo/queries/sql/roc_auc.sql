WITH ranked AS (
    SELECT app_name, puzzle_language, date_trunc('month', install_date)::DATE AS install_month,
           retention_status_m AS label,
           (rank() OVER by_probability + count(*) OVER by_probability) / 2 AS mid_rank
    FROM scored_rows
    WINDOW by_probability AS (
        PARTITION BY app_name, puzzle_language, date_trunc('month', install_date)
        ORDER BY probability)
)
SELECT app_name, puzzle_language, install_month, count(*) FILTER (label = 1) AS n_retained,
       count(*) FILTER (label = 0) AS n_churned,
       (sum(mid_rank * label) - n_retained * (n_retained + 1) / 2)
           / nullif(n_retained * n_churned, 0) AS auc
FROM ranked
GROUP BY app_name, puzzle_language, install_month
