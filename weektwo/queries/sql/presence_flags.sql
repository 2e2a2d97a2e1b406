SELECT *, (first_iap_date IS NOT NULL)::INT AS iap_status_m,
       (retention_ts IS NOT NULL)::INT AS retention_status_m
FROM stored_report
