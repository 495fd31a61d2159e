WITH {{feed}}
SELECT DISTINCT tourney_id, tourney_name, surface, draw_size, tourney_level, tourney_date,
       {{compact_date tourney_date}}::TIMESTAMP AS tourney_start_date
FROM feed
