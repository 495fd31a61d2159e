WITH {{feed}}
SELECT line_id, tourney_id, tourney_name, surface, draw_size, tourney_level, tourney_date FROM feed
