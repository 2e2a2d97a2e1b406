SELECT *, CASE WHEN enjoy_status IS NULL THEN -1 WHEN enjoy_status = 'enjoy-yes' THEN 1
               ELSE 0 END AS enjoy_status_m
FROM stored_report
