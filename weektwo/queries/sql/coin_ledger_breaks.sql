WITH ledger AS (
    SELECT DISTINCT * EXCLUDE (received_ts) FROM player_events
    WHERE source IN ('play_levels', 'coin_gains', 'coin_costs')
), alone AS (
    SELECT * FROM ledger
    QUALIFY count(*) OVER (PARTITION BY user_id, app_name, platform, puzzle_language, ts) = 1
), balances AS (
    SELECT user_id, app_name, platform, puzzle_language, ts, max(coin_after) AS balance
    FROM ledger WHERE coin_after IS NOT NULL GROUP BY ALL
)
SELECT a.user_id, a.app_name, a.platform, a.puzzle_language, count(*) AS n_checked,
       count(*) FILTER (coin_before != balance) AS n_breaks,
       sum(coin_before - balance)::BIGINT AS net_difference,
       min(a.ts) FILTER (coin_before != balance) AS first_break_ts
FROM alone a
ASOF JOIN balances b ON a.user_id = b.user_id AND a.app_name = b.app_name
    AND a.platform = b.platform AND a.puzzle_language = b.puzzle_language AND a.ts > b.ts
WHERE coin_before IS NOT NULL
GROUP BY ALL
HAVING n_breaks > 0
