SELECT source, arrival::DATE AS load_date, count(*) AS n_events, sum(deliveries)::BIGINT AS n_rows,
       count(*) FILTER (deliveries > 1) AS n_repeated, count(*) FILTER (loads > 1) AS n_resent,
       max(deliveries) AS max_deliveries
FROM (
    SELECT * EXCLUDE (received_ts), min(received_ts) AS arrival, count(*) AS deliveries,
           count(DISTINCT received_ts) AS loads
    FROM all_events GROUP BY ALL
)
GROUP BY ALL
