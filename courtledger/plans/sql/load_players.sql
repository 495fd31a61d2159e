WITH {{feed}}, {{stored_warehouse}}, {{player_load}}
SELECT * FROM players_after
