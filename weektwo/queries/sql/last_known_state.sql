SELECT user_id, app_name, platform, puzzle_language, install_date, coin_after, enjoy_status,
       first_iap_date
FROM built_report
