SELECT m.id, m.tourney_id, year(t.tourney_date)::INT AS season, t.tourney_name, t.surface, t.tourney_date,
       w.name AS winner_name, w.ioc AS winner_ioc, w.ht AS winner_ht,
       l.name AS loser_name, l.ioc AS loser_ioc, l.ht AS loser_ht, m.score
FROM stored_matches m
LEFT JOIN stored_tournaments t ON t.tourney_id = m.tourney_id
LEFT JOIN stored_players w ON w.id = m.winner_id
LEFT JOIN stored_players l ON l.id = m.loser_id
