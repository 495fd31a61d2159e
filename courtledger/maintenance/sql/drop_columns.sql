SELECT * EXCLUDE (player1_id, player2_id) FROM legacy_matches
