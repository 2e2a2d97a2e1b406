SELECT source, user_id, sum(count(*)) OVER (PARTITION BY source)::BIGINT AS table_rows,
       count(*) AS n_rows
FROM all_events
WHERE user_id IS NOT NULL
GROUP BY source, user_id
QUALIFY 1000 * n_rows > table_rows
