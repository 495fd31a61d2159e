players_before AS (SELECT id, name, hand, ht, ioc FROM first_run WHERE table_name = 'players'),
tournaments_before AS (
    SELECT id, tourney_id, tourney_name, surface, draw_size, tourney_level, tourney_date, tourney_start_date
    FROM first_run WHERE table_name = 'tournaments'
),
matches_before AS (
    SELECT id, tourney_id, winner_id, loser_id, winner_entry, loser_entry, winner_name, loser_name, score
    FROM first_run WHERE table_name = 'matches'
)
