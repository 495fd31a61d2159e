WITH offered AS (
    SELECT 'players' AS table_name, row_id, [name, ioc] AS key_values, [name] AS required FROM offered_players
    UNION ALL
    SELECT 'tournaments', row_id, [tourney_id], [tourney_name] FROM offered_tournaments
    UNION ALL
    SELECT 'matches', row_id, [tourney_id, winner_id::VARCHAR, loser_id::VARCHAR] AS ids, ids FROM offered_matches
),
stored AS (
    SELECT 'players' AS table_name, [name, ioc] AS key_values FROM stored_players
    UNION ALL SELECT 'tournaments', [tourney_id] FROM stored_tournaments
    UNION ALL SELECT 'matches', [tourney_id, winner_id::VARCHAR, loser_id::VARCHAR] FROM stored_matches
),
keyed AS (FROM offered WHERE list_count(key_values) = len(key_values))
SELECT * FROM (
    SELECT table_name, row_id, 'not_null' AS violation, len(required) - list_count(required) AS offences FROM offered
    UNION ALL
    SELECT table_name, row_id, 'unique_in_batch', count(*) OVER (PARTITION BY table_name, key_values) - 1 FROM keyed
    UNION ALL
    SELECT table_name, row_id, 'unique_in_store', count(*) FROM keyed JOIN stored USING (table_name, key_values)
    GROUP BY table_name, row_id
)
WHERE offences > 0
