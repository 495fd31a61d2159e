WITH split AS (
    SELECT id, list_filter(string_split(coalesce(score, ''), ' '), lambda piece: piece <> '') AS pieces,
           list_filter(pieces, lambda piece: regexp_full_match(piece, '\d\d?-\d\d?(\(\d\d?\))?|\[\d\d?-\d\d?\]'))
               AS sets,
           list_filter(pieces, lambda piece: NOT list_contains(sets, piece))[1] AS ending
    FROM stored_matches
),
numbered AS (SELECT id, ending, unnest(sets) AS piece, generate_subscripts(sets, 1) AS set_no FROM split)
SELECT id AS match_id, set_no::INT AS set_no, numbers[1] AS winner_games, numbers[2] AS loser_games,
       numbers[3] AS tiebreak_points, piece[1] = '[' AS match_tiebreak, ending
FROM (SELECT *, regexp_extract_all(piece, '\d+')::INT[] AS numbers FROM numbered)
UNION ALL
SELECT id, 0, NULL, NULL, NULL, NULL, ending FROM split WHERE len(sets) = 0
