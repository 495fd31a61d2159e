WITH {{file_feed}}, {{empty_warehouse}}, {{full_run}}
SELECT m.*, w.ioc AS winner_ioc, w.ht AS winner_ht, l.ioc AS loser_ioc, l.ht AS loser_ht,
       t.id AS tournament_id, t.tourney_name, t.tourney_date
FROM new_matches m
JOIN players_after w ON w.id = m.winner_id
JOIN players_after l ON l.id = m.loser_id
LEFT JOIN tournaments_after t ON t.tourney_id = m.tourney_id
