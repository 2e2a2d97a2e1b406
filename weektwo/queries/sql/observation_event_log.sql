SELECT * FROM first_week_log
