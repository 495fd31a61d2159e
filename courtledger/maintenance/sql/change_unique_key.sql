SELECT unique_key, id, count(*) OVER same_key AS holders, min(id) OVER same_key AS first_id
FROM (
    SELECT 'name' AS unique_key, [name] AS key_values, id FROM stored_players
    UNION ALL
    SELECT 'name,ioc', [name, ioc], id FROM stored_players
)
WINDOW same_key AS (PARTITION BY key_values)
QUALIFY holders > 1
