SELECT app_name, puzzle_language, platform, first_nation, install_month, count(*) AS n_rows,
       count(DISTINCT user_id) AS n_users, count(retention_ts) AS n_retained,
       count(first_iap_date) AS n_payers, count(retention_ts) / count(*) AS retained_share,
       avg(load_days) AS mean_load_days
FROM (SELECT * REPLACE (coalesce(first_nation, 'unknown') AS first_nation),
             date_trunc('month', install_date)::DATE AS install_month
      FROM stored_report)
GROUP BY CUBE (app_name, puzzle_language, platform, first_nation, install_month)
HAVING count(*) > 0
