SELECT * EXCLUDE (retention_ts, retention_predict) FROM built_report
