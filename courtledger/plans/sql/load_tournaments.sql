WITH {{feed}}, {{stored_warehouse}}, players_accepted AS (SELECT true), {{tournament_load}}
SELECT * FROM tournaments_after
