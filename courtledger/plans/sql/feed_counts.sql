WITH {{feed}}, {{appearances}}
SELECT tour_scope,
       (SELECT count(*) FROM feed WHERE tour_scope IN (tour, 'all')) AS match_lines,
       (SELECT count(DISTINCT [name, hand, ht, ioc]) FROM appearances WHERE tour_scope IN (tour, 'all')) AS player_rows,
       (SELECT count(DISTINCT [tourney_id, tourney_name, surface, draw_size, tourney_level, tourney_date])
        FROM feed WHERE tour_scope IN (tour, 'all')) AS tournament_rows,
       (SELECT count(DISTINCT [
            tourney_id, score, winner_seed, winner_entry, winner_name, loser_seed, loser_entry, loser_name
        ]) FROM feed WHERE tour_scope IN (tour, 'all')) AS match_rows
FROM (VALUES ('wta'), ('atp'), ('all')) scopes(tour_scope)
