WITH {{feed}}
SELECT line_id FROM feed
WHERE tourney_id IS NULL
   OR NOT EXISTS (FROM stored_players WHERE name = winner_name)
   OR NOT EXISTS (FROM stored_players WHERE name = loser_name)
