WITH {{current_lines}}, {{origins}},
changes AS (
    SELECT m.id, v.score, m.score AS old_score, v.line_id
    FROM stored_matches m
    JOIN origins o ON o.tourney_id = m.tourney_id AND o.winner_name = m.winner_name AND o.loser_name = m.loser_name
    JOIN current_lines v ON v.tour = o.tour AND v.tourney_id = o.tourney_id AND v.match_num = o.match_num
    WHERE v.winner_name = m.winner_name AND v.loser_name = m.loser_name
      AND v.score IS NOT NULL AND v.score IS DISTINCT FROM m.score
)
SELECT m.* REPLACE (coalesce(c.score, m.score) AS score), c.old_score, c.line_id AS corrected_by
FROM stored_matches m LEFT JOIN changes c ON c.id = m.id
