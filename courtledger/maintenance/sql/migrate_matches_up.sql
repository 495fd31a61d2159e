SELECT * EXCLUDE (player1_id, player2_id, winner_seed, loser_seed) FROM legacy_matches
