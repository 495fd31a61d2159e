SELECT table_name, offered, inserted, offered - inserted AS ignored, rows_after
FROM (
    SELECT 'players' AS table_name,
           (SELECT count(*) FROM (SELECT DISTINCT name, hand, ht, ioc FROM appearances)) AS offered,
           (SELECT count(*) FROM new_players) AS inserted, (SELECT count(*) FROM players_after) AS rows_after
    UNION ALL
    SELECT 'tournaments',
           (SELECT count(*) FROM (
               SELECT DISTINCT tourney_id, tourney_name, surface, draw_size, tourney_level, tourney_date FROM feed
           )),
           (SELECT count(*) FROM new_tournaments), (SELECT count(*) FROM tournaments_after)
    WHERE (FROM players_accepted)
    UNION ALL
    SELECT 'matches', (SELECT count(*) FROM candidates),
           (SELECT count(*) FROM new_matches), (SELECT count(*) FROM matches_after)
    WHERE (FROM tournaments_accepted)
)
