WITH {{feed}},
candidates AS (
    SELECT f.line_id, f.place = min(f.place) OVER (PARTITION BY f.tourney_id, w.id, l.id) AS is_first,
           EXISTS (FROM stored_matches m WHERE m.tourney_id = f.tourney_id AND m.winner_id = w.id AND m.loser_id = l.id)
               AS is_stored
    FROM feed f JOIN stored_players w ON w.name = f.winner_name JOIN stored_players l ON l.name = f.loser_name
    WHERE f.tourney_id IS NOT NULL
),
tallies AS (
    SELECT line_id, count(*) AS pairs, count(*) FILTER (is_first AND NOT is_stored) AS fresh,
           bool_and(is_stored) AS all_stored
    FROM candidates GROUP BY line_id
)
SELECT line_id,
       CASE WHEN tourney_id IS NULL THEN 'no_tourney_id'
            WHEN NOT EXISTS (FROM stored_players WHERE name = winner_name) THEN 'unknown_winner'
            WHEN NOT EXISTS (FROM stored_players WHERE name = loser_name) THEN 'unknown_loser'
            WHEN fresh > 0 THEN 'inserted' WHEN all_stored THEN 'stored' ELSE 'repeat' END AS outcome,
       coalesce(pairs, 0) AS candidates, coalesce(fresh, 0) AS new_keys
FROM feed LEFT JOIN tallies USING (line_id)
