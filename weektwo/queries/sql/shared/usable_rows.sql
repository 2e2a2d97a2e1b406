SELECT * REPLACE (coalesce(first_nation, 'unknown') AS first_nation,
                  coalesce(level_max, 0) AS level_max, coalesce(coin_after, 200) AS coin_after),
       CASE WHEN enjoy_status IS NULL THEN -1 WHEN enjoy_status = 'enjoy-yes' THEN 1
            ELSE 0 END AS enjoy_status_m,
       (first_iap_date IS NOT NULL)::INT AS iap_status_m,
       (retention_ts IS NOT NULL)::INT AS retention_status_m
FROM stored_report
WHERE load_days IS NOT NULL AND challenge_gids IS NOT NULL AND challenge_games IS NOT NULL
