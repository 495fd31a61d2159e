WITH {{feed}}, {{match_rows}}
SELECT m.* EXCLUDE (place), w.id AS winner_id, w.ioc AS winner_ioc, l.id AS loser_id, l.ioc AS loser_ioc,
       t.id AS tournament_id
FROM match_rows m
LEFT JOIN stored_players w ON w.name = m.winner_name
LEFT JOIN stored_players l ON l.name = m.loser_name
LEFT JOIN stored_tournaments t ON t.tourney_id = m.tourney_id
