SELECT * FROM stored_report
WHERE app_name = 'word' AND puzzle_language = 'En'
  AND install_date BETWEEN '2024-01-05' AND '2024-02-29'
