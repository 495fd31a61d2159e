WITH {{offered_player_load}}, {{offered_tournament_load}}, {{offered_match_load}}
SELECT table_name, offered, bad_rows, inserted, stored + inserted AS rows_after
FROM (VALUES
    ('players', (SELECT count(DISTINCT (name, hand, ht, ioc)) FROM offered_players), (SELECT count(*) FROM bad_players),
     (SELECT count(*) FROM new_players), (SELECT count(*) FROM stored_players)),
    ('tournaments', (SELECT count(*) FROM offered_tournaments), (SELECT count(*) FROM bad_tournaments),
     (SELECT count(*) FROM new_tournaments), (SELECT count(*) FROM stored_tournaments)),
    ('matches', (SELECT count(*) FROM offered_matches), 0,
     (SELECT count(*) FROM new_matches), (SELECT count(*) FROM stored_matches))
) counts(table_name, offered, bad_rows, inserted, stored)
