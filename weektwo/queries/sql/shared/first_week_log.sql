SELECT DISTINCT user_id, app_name, platform, puzzle_language, ts, level, challenge_date,
       coin_after, name, install_date, first_nation, first_iap_date, type
FROM install_events
WHERE counted AND day_no BETWEEN 0 AND 6
