WITH keys AS (
    SELECT 'players' AS table_name, 'id' AS unique_key, list([id::VARCHAR]) AS held FROM stored_players
    UNION ALL SELECT 'players', 'name,ioc', list([name, ioc]) FROM stored_players
    UNION ALL SELECT 'tournaments', 'id', list([id::VARCHAR]) FROM stored_tournaments
    UNION ALL SELECT 'tournaments', 'tourney_id', list([tourney_id]) FROM stored_tournaments
    UNION ALL SELECT 'matches', 'id', list([id::VARCHAR]) FROM stored_matches
    UNION ALL
    SELECT 'matches', 'tourney_id,winner_id,loser_id', list([tourney_id, winner_id::VARCHAR, loser_id::VARCHAR])
    FROM stored_matches
)
SELECT table_name, unique_key, len(every) AS row_count, len(every) - len(filled) AS unfilled_rows,
       len(filled) - len(list_distinct(filled)) AS surplus_rows
FROM (SELECT *, coalesce(held, []) AS every, list_filter(every, lambda k: list_count(k) = len(k)) AS filled FROM keys)
