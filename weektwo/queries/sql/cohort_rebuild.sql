SELECT * FROM stored_report
WHERE NOT (app_name = 'word' AND puzzle_language = 'En' AND install_date = '2024-03-01')
UNION ALL
SELECT * FROM built_report
WHERE app_name = 'word' AND puzzle_language = 'En' AND install_date = '2024-03-01'
