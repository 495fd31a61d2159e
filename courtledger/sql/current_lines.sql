{{feed}},
current_lines AS (
    SELECT * FROM feed
    WHERE tourney_id IS NOT NULL AND match_num IS NOT NULL
    QUALIFY line_id = max(line_id) OVER (PARTITION BY tour, tourney_id, match_num)
)
