players_before AS (FROM stored_players),
tournaments_before AS (FROM stored_tournaments),
matches_before AS (FROM stored_matches)
