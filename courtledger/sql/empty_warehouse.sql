players_before AS (FROM stored_players WHERE false),
tournaments_before AS (FROM stored_tournaments WHERE false),
matches_before AS (FROM stored_matches WHERE false)
