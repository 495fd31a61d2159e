{{match_rows}},
candidates AS (
    SELECT m.*, w.id AS winner_id, l.id AS loser_id
    FROM match_rows m
    LEFT JOIN players_after w ON w.name = m.winner_name
    LEFT JOIN players_after l ON l.name = m.loser_name
),
unseen_matches AS (
    SELECT * FROM candidates ANTI JOIN matches_before USING (tourney_id, winner_id, loser_id)
    WHERE tourney_id IS NOT NULL AND winner_id IS NOT NULL AND loser_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY tourney_id, winner_id, loser_id ORDER BY place) = 1
),
new_matches AS (
    SELECT (SELECT coalesce(max(id), 0) FROM matches_before)
               + row_number() OVER (ORDER BY place, winner_id, loser_id) AS id,
           tourney_id, winner_id, loser_id, winner_entry, loser_entry, winner_name, loser_name, score
    FROM unseen_matches WHERE (FROM tournaments_accepted)
),
matches_after AS (FROM matches_before UNION ALL FROM new_matches)
