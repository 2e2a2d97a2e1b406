WITH sliced AS (
    SELECT *,
           unnest(['platform', 'first_nation', 'load_days', 'enjoy_status_m', 'iap_status_m'])
               AS dimension,
           unnest([platform, first_nation, load_days::VARCHAR, enjoy_status_m::VARCHAR,
                   iap_status_m::VARCHAR]) AS slice
    FROM (SELECT *,
                 avg((NOT is_right)::INT) OVER (PARTITION BY app_name, puzzle_language) AS overall
          FROM scored_rows)
)
SELECT app_name, puzzle_language, dimension, slice, count(*) AS n_rows,
       count(*) FILTER (NOT is_right) AS n_wrong,
       count(*) FILTER (retention_status_m = 1 AND NOT is_right) AS n_missed,
       n_wrong / n_rows AS error_rate, error_rate / nullif(min(overall), 0) AS error_ratio
FROM sliced
GROUP BY app_name, puzzle_language, dimension, slice
