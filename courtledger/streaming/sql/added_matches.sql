WITH {{feed}}
SELECT tourney_id, w.id AS winner_id, l.id AS loser_id, winner_entry, loser_entry, winner_name, loser_name, score,
       line_id AS first_line_id
FROM feed f JOIN stored_players w ON w.name = winner_name JOIN stored_players l ON l.name = loser_name
WHERE tourney_id IS NOT NULL
  AND NOT EXISTS (FROM stored_matches m WHERE m.tourney_id = f.tourney_id AND m.winner_id = w.id AND m.loser_id = l.id)
QUALIFY line_id = min(line_id) OVER (PARTITION BY tourney_id, w.id, l.id)
