SELECT *, ts::DATE AS event_date, type IS NOT NULL AS counted,
       type IS NOT NULL OR source = 'item_use' AS is_return
FROM (
    SELECT * REPLACE (coin_after::BIGINT AS coin_after), 'play_levels' AS source,
           'play_level' AS type
    FROM play_levels
    UNION ALL BY NAME
    SELECT *, 'challenge_play_levels' AS source, 'challege_play_level' AS type
    FROM challenge_play_levels
    UNION ALL BY NAME
    SELECT *, coin_before::BIGINT + coin_award AS coin_after, 'coin_gains' AS source,
           'coin_gain' AS type
    FROM coin_gains
    UNION ALL BY NAME
    SELECT *, coin_before::BIGINT - cost AS coin_after, 'coin_costs' AS source, 'coin_cost' AS type
    FROM coin_costs
    UNION ALL BY NAME
    SELECT *, 'item_use' AS source,
           CASE item_type WHEN 'hint' THEN 'item_use_hint'
                          WHEN 'video_hint' THEN 'item_use_videohint' END AS type
    FROM item_use
    UNION ALL BY NAME
    SELECT *, 'reward_videos' AS source,
           CASE WHEN slot IN ('coin', 'hint') THEN 'reward_video' END AS type
    FROM reward_videos
    UNION ALL BY NAME
    SELECT *, 'sys_new_taps' AS source,
           CASE WHEN name LIKE '%enjoy%' THEN 'sys_new_tap' END AS type
    FROM sys_new_taps
)
