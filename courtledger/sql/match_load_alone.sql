{{stored_warehouse}},
players_after AS (FROM players_before),
tournaments_accepted AS (SELECT true),
{{match_load}}
