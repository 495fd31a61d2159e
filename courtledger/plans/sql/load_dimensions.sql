WITH {{file_feed}}, {{stored_warehouse}}, {{player_load}}, {{tournament_load}}
SELECT 'players' AS table_name, * FROM players_after
UNION ALL BY NAME
SELECT 'tournaments' AS table_name, * FROM tournaments_after
