WITH {{feed}}, {{match_rows}}
SELECT m.* EXCLUDE (place), t.id AS tournament_id
FROM match_rows m LEFT JOIN stored_tournaments t ON t.tourney_id = m.tourney_id
