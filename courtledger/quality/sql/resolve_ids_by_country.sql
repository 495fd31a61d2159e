WITH {{feed}}, {{appearances}},
holders AS (SELECT name, count(*) AS holders, min(id) AS id FROM stored_players GROUP BY name),
resolved AS (
    SELECT line_id, lost, coalesce(p.id, if(holders = 1, h.id, NULL)) AS player_id,
           CASE WHEN p.id IS NOT NULL THEN 'name_and_country' WHEN holders = 1 THEN 'name_only'
                WHEN holders > 1 THEN 'ambiguous' ELSE 'unknown' END AS basis
    FROM appearances a
    LEFT JOIN (SELECT name, ioc, min(id) AS id FROM stored_players GROUP BY ALL) p ON p.name = a.name AND p.ioc = a.ioc
    LEFT JOIN holders h ON h.name = a.name
)
SELECT line_id, w.player_id AS winner_player_id, w.basis AS winner_basis,
       l.player_id AS loser_player_id, l.basis AS loser_basis
FROM resolved w JOIN resolved l USING (line_id) WHERE l.lost AND NOT w.lost
