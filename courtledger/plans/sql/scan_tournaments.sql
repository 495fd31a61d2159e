SELECT * FROM stored_tournaments
