WITH RECURSIVE {{results}},
links AS (
    SELECT line_id, winner_id, round,
           lead(line_id) OVER (PARTITION BY tour, tourney_id, source_id ORDER BY played) AS next_line_id
    FROM sides WHERE round <> 'RR' QUALIFY won
),
tree AS (
    SELECT line_id, next_line_id, line_id AS root_line_id, 0 AS hops, winner_id AS root_winner_id,
           round = 'F' AS reaches_final
    FROM links WHERE next_line_id IS NULL
    UNION ALL
    SELECT l.line_id, l.next_line_id, t.root_line_id, t.hops + 1, t.root_winner_id, t.reaches_final
    FROM links l JOIN tree t ON t.line_id = l.next_line_id
)
SELECT * FROM tree
