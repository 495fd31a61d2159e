WITH {{offered_player_load}}
SELECT o.row_id,
       CASE WHEN o.name IS NULL OR o.ioc IS NULL THEN 'null_key'
            WHEN EXISTS (FROM stored_players s WHERE s.name = o.name AND s.ioc = o.ioc) THEN 'stored'
            WHEN o.row_id NOT IN (SELECT row_id FROM first_offers) THEN 'repeat'
            WHEN o.row_id IN (SELECT row_id FROM bad_players) THEN 'bad_height'
            WHEN n.id IS NULL THEN 'rolled_back'
            ELSE 'inserted' END AS outcome,
       n.id AS new_id,
       (SELECT count(*) FROM stored_players) + (SELECT count(*) FROM new_players) AS rows_after
FROM offered_players o LEFT JOIN new_players n ON n.row_id = o.row_id
