SELECT least(winner_id, loser_id) AS low_id, greatest(winner_id, loser_id) AS high_id,
       count(*) OVER pair AS meetings,
       count(*) FILTER (winner_id < loser_id) OVER pair AS low_wins,
       count(*) FILTER (winner_id > loser_id) OVER pair AS high_wins,
       tourney_date AS last_date, winner_id AS last_winner_id, score AS last_score
FROM stored_matches m LEFT JOIN stored_tournaments USING (tourney_id) WHERE winner_id <> loser_id
WINDOW pair AS (PARTITION BY low_id, high_id)
QUALIFY row_number() OVER (pair ORDER BY tourney_date DESC NULLS LAST, m.id DESC) = 1
