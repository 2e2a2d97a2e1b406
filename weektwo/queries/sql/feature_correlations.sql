WITH vectors AS (
    SELECT app_name, puzzle_language, unnest(range(1, 8)) AS a,
           ['level_max', 'load_days', 'challenge_gids', 'challenge_games', 'coin_after',
            'enjoy_status_m', 'iap_status_m', 'retention_status_m'] AS names,
           [level_max, load_days, challenge_gids, challenge_games, coin_after, enjoy_status_m,
            iap_status_m, retention_status_m] AS x
    FROM usable_rows
)
SELECT app_name, puzzle_language, names[a] AS variable_a, names[b] AS variable_b,
       count(*) AS n_rows, avg(x[a]) AS mean_a, avg(x[b]) AS mean_b,
       IF(isnan(corr(x[a], x[b])), NULL, corr(x[a], x[b])) AS correlation
FROM (SELECT *, unnest(range(a + 1, 9)) AS b FROM vectors)
GROUP BY ALL
