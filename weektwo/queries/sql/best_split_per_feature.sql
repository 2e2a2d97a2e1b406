WITH cuts AS (
    SELECT app_name, puzzle_language, feature, (value + lead(value) OVER up) / 2 AS threshold,
           sum(n) OVER up::BIGINT AS n_left, sum(retained) OVER up::BIGINT AS retained_left,
           (sum(n) OVER down - n)::BIGINT AS n_right,
           (sum(retained) OVER down - retained)::BIGINT AS retained_right
    FROM (SELECT app_name, puzzle_language, feature, value, count(*) AS n,
                 sum(retention_status_m) AS retained
          FROM input_values GROUP BY ALL)
    WINDOW up AS (PARTITION BY app_name, puzzle_language, feature ORDER BY value),
           down AS (PARTITION BY app_name, puzzle_language, feature ORDER BY value DESC)
), tied AS (
    SELECT app_name, puzzle_language, feature, threshold,
           2 * (retained_left * (1 - retained_left / n_left)
                + retained_right * (1 - retained_right / n_right)) / (n_left + n_right) AS gini,
           n_left, retained_left, n_right, retained_right
    FROM cuts
    WHERE threshold IS NOT NULL
    QUALIFY gini <= min(gini) OVER (PARTITION BY app_name, puzzle_language, feature) + 1e-12
)
SELECT * FROM tied
QUALIFY threshold = min(threshold) OVER (PARTITION BY app_name, puzzle_language, feature)
