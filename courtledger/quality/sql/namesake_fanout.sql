WITH shared AS (SELECT name, count(*) AS players FROM stored_players GROUP BY name HAVING players > 1),
involved AS (
    SELECT p.name, m.* FROM stored_matches m JOIN stored_players p ON p.id = m.winner_id
    UNION
    SELECT p.name, m.* FROM stored_matches m JOIN stored_players p ON p.id = m.loser_id
)
SELECT name, players, count(id) AS match_rows,
       count(DISTINCT [tourney_id, winner_name, loser_name]) FILTER (id IS NOT NULL) AS named_matches,
       match_rows - named_matches AS surplus_rows, count(*) FILTER (winner_id = loser_id) AS self_matches
FROM shared LEFT JOIN involved USING (name) GROUP BY name, players
