SELECT *, (event_date - install_date)::INT AS day_no
FROM merged_installs JOIN player_events USING (user_id, app_name, platform, puzzle_language)
