SELECT *, NULL::VARCHAR AS winner_entry, NULL::VARCHAR AS loser_entry FROM offered_matches
