WITH {{offered_match_load}}
SELECT * FROM new_matches
