WITH {{feed}}
SELECT line_id, tourney_id, winner_seed, winner_entry, winner_name, loser_seed, loser_entry, loser_name, score
FROM feed
