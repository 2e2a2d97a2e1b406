SELECT install_date,
       (SELECT count(*) FROM stored_report s WHERE s.install_date = d.install_date) AS n_replaced,
       count(user_id) AS n_rows, count(retention_ts) AS n_retained,
       coalesce(sum(load_days), 0)::BIGINT AS sum_load_days,
       coalesce(sum(coin_after), 0)::BIGINT AS sum_coin_after
FROM (SELECT DATE '2024-03-01' + n::INT AS install_date FROM range(55) t(n)) d
LEFT JOIN built_report USING (install_date)
GROUP BY d.install_date
