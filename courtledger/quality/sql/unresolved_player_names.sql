WITH {{feed}}, {{appearances}}
SELECT name, count(*) FILTER (NOT lost) AS as_winner, count(*) FILTER (lost) AS as_loser,
       count(DISTINCT tourney_id) AS tournaments, min(line_id) AS first_line_id, count(ioc) > 0 AS has_country
FROM appearances ANTI JOIN stored_players USING (name) WHERE name IS NOT NULL GROUP BY name
