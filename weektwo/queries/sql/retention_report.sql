SELECT * FROM built_report
