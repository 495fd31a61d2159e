SELECT *, NULL::INTEGER AS winner_seed, NULL::INTEGER AS loser_seed FROM stored_matches
