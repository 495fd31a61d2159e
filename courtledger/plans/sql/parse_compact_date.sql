WITH {{feed}}
SELECT line_id, tourney_date, {{compact_date tourney_date}} AS day FROM feed
