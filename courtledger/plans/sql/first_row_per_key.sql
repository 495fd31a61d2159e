SELECT name, ioc, row_id, batch_id, hand, ht FROM offered_players
WHERE name IS NOT NULL AND ioc IS NOT NULL
QUALIFY row_id = min(row_id) OVER (PARTITION BY name, ioc)
