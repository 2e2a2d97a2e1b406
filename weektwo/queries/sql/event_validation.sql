WITH judged AS (
    SELECT source,
           CASE WHEN user_id IS NULL OR app_name IS NULL OR platform IS NULL
                     OR puzzle_language IS NULL THEN 'null_player'
                WHEN ts IS NULL THEN 'null_ts'
                WHEN platform NOT IN ('googleplay', 'ios') THEN 'other_platform'
                WHEN length(puzzle_language) > 2 THEN 'language_variant'
                WHEN count(install_date) = 0 THEN 'no_install'
                WHEN bool_and(event_date < install_date) THEN 'before_install'
                WHEN NOT bool_or(event_date - install_date BETWEEN 0 AND 13) THEN 'outside_windows'
                WHEN bool_or(counted AND event_date - install_date BETWEEN 0 AND 6
                             OR is_return AND event_date - install_date BETWEEN 7 AND 13)
                    THEN 'used'
                ELSE 'not_counted' END AS verdict
    FROM (SELECT *, row_number() OVER () AS row_no FROM all_events)
    LEFT JOIN merged_installs USING (user_id, app_name, platform, puzzle_language)
    GROUP BY row_no, source, user_id, app_name, platform, puzzle_language, ts
)
SELECT source, verdict, count(*) AS n_rows FROM judged GROUP BY ALL
