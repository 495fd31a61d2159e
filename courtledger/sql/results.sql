{{current_lines}},
results AS (
    SELECT *, row_number() OVER (ORDER BY day, tourney_id, {{integer match_num}} NULLS LAST, line_id) AS played
    FROM (SELECT *, {{compact_date tourney_date}} AS day FROM current_lines)
    WHERE day IS NOT NULL AND winner_id <> loser_id
),
sides AS (
    SELECT *, true AS won, winner_id AS source_id, loser_id AS opponent_id FROM results
    UNION ALL
    SELECT *, false, loser_id, winner_id FROM results
)
