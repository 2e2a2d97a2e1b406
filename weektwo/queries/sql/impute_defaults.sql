SELECT * REPLACE (coalesce(first_nation, 'unknown') AS first_nation,
                  coalesce(level_max, 0) AS level_max, coalesce(coin_after, 200) AS coin_after)
FROM stored_report
