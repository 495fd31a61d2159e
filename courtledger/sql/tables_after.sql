SELECT 'players' AS table_name, * FROM players_after
UNION ALL BY NAME SELECT 'tournaments' AS table_name, * FROM tournaments_after
UNION ALL BY NAME SELECT 'matches' AS table_name, * FROM matches_after
