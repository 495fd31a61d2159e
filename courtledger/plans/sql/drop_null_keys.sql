SELECT * FROM offered_matches WHERE tourney_id IS NOT NULL AND winner_id IS NOT NULL AND loser_id IS NOT NULL
