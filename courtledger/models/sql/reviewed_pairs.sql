SELECT least(left_id, right_id) AS one_id, greatest(left_id, right_id) AS other_id,
       arg_max(same_person, review_id) AS verdict
FROM player_reviews
WHERE same_person IS NOT NULL AND left_id <> right_id
  AND left_id IN (SELECT id FROM stored_players) AND right_id IN (SELECT id FROM stored_players)
GROUP BY ALL
