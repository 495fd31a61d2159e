SELECT * EXCLUDE (player1_id, player2_id, winner_seed, loser_seed),
       NULL::INTEGER AS winner_seed, NULL::INTEGER AS loser_seed
FROM legacy_matches
