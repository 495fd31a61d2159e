SELECT * FROM stored_players
