SELECT id, name, ioc, count(*) OVER same_name AS holders, min(id) OVER same_name AS first_id
FROM stored_players
WINDOW same_name AS (PARTITION BY name)
QUALIFY holders > 1
