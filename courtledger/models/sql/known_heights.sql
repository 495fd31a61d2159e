SELECT id, CASE WHEN ht BETWEEN 120 AND 230 THEN ht END AS known_ht,
       CASE WHEN known_ht IS NULL THEN 'fill' WHEN id % 5 = 0 THEN 'test' ELSE 'train' END AS row_use
FROM stored_players
