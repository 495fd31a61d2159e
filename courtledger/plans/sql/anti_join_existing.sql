SELECT tourney_id, winner_id, loser_id, * EXCLUDE (tourney_id, winner_id, loser_id)
FROM offered_matches ANTI JOIN stored_matches USING (tourney_id, winner_id, loser_id)
WHERE tourney_id IS NOT NULL AND winner_id IS NOT NULL AND loser_id IS NOT NULL
