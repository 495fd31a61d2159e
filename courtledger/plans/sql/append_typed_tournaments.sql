WITH {{offered_tournament_load}}
SELECT * FROM stored_tournaments UNION ALL SELECT * FROM new_tournaments
