WITH binned AS (
    SELECT *, least(9, greatest(0, CASE feature
                  WHEN 'level_max' THEN floor(value / 5) WHEN 'coin_after' THEN floor(value / 50)
                  WHEN 'enjoy_status_m' THEN value + 1 ELSE value END)) AS own_bin,
           unnest(range(10)) AS bin
    FROM input_values
), counts AS (
    SELECT app_name, puzzle_language, install_date, feature, bin, count(*) AS n,
           count(*) FILTER (own_bin = bin) AS in_bin
    FROM binned GROUP BY ALL
), shares AS (
    SELECT app_name, puzzle_language, c.install_date, feature, bin, c.n AS n_rows,
           sum(h.n)::BIGINT AS n_history, (c.in_bin + 0.5) / (c.n + 5) AS p,
           (sum(h.in_bin)::DOUBLE + 0.5) / (sum(h.n) + 5) AS q
    FROM counts c JOIN counts h USING (app_name, puzzle_language, feature, bin)
    WHERE c.install_date - h.install_date BETWEEN 1 AND 56
    GROUP BY ALL
)
SELECT app_name, puzzle_language, install_date, feature, n_rows, n_history,
       sum((p - q) * ln(p / q)) AS psi
FROM shares
GROUP BY ALL
