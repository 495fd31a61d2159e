WITH {{feed}}, {{origins}}
SELECT m.id, tourney_id, m.winner_id, m.loser_id,
       {{integer o.winner_seed}} AS winner_seed, {{integer o.loser_seed}} AS loser_seed, o.line_id AS source_line_id
FROM stored_matches m LEFT JOIN origins o USING (tourney_id, winner_name, loser_name)
