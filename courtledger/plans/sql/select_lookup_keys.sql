SELECT id AS winner_id, name AS winner_name, ioc AS winner_ioc FROM stored_players
UNION ALL BY NAME
SELECT id AS loser_id, name AS loser_name, ioc AS loser_ioc FROM stored_players
UNION ALL BY NAME
SELECT id AS tournament_id, tourney_id FROM stored_tournaments
