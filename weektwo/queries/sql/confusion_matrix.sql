SELECT app_name, puzzle_language, platform, actual AS retention_status_m,
       predicted AS retention_predict_m,
       count(*) FILTER (s.retention_status_m = actual AND s.retention_predict_m = predicted)
           AS n_rows,
       n_rows / count(*) AS share
FROM (SELECT *, unnest([0, 0, 1, 1]) AS actual, unnest([0, 1, 0, 1]) AS predicted
      FROM scored_rows) s
GROUP BY app_name, puzzle_language, platform, actual, predicted
