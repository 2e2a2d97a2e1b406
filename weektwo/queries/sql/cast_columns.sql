SELECT * REPLACE (install_date::VARCHAR AS install_date,
                  strftime(retention_ts, '%Y-%m-%d %H:%M:%S.%f') AS retention_ts)
FROM stored_report
