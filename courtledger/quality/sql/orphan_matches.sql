SELECT * FROM (
    SELECT id, tourney_id, winner_id, loser_id,
           tourney_id NOT IN (SELECT tourney_id FROM stored_tournaments) AS no_tournament,
           winner_id NOT IN (SELECT id FROM stored_players) AS no_winner,
           loser_id NOT IN (SELECT id FROM stored_players) AS no_loser,
           winner_id = loser_id AS self_match
    FROM stored_matches
)
WHERE no_tournament OR no_winner OR no_loser OR self_match
