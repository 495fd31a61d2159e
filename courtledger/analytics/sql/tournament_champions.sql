WITH {{results}},
events AS (
    SELECT tour, tourney_id, count(*) FILTER (won) AS match_count, count(DISTINCT source_id) AS players,
           min(day) AS first_day,
           (sum({{integer minutes}}) FILTER (won AND {{integer minutes}} > 0))::BIGINT AS total_minutes
    FROM sides GROUP BY tour, tourney_id
),
finals AS (
    SELECT tour, tourney_id, winner_id AS champion_id, winner_name AS champion_name, loser_id AS runner_up_id,
           score AS final_score, count(*) OVER (PARTITION BY tour, tourney_id, winner_id) AS champion_wins
    FROM results
    QUALIFY played = max(played) FILTER (round = 'F') OVER (PARTITION BY tour, tourney_id)
)
SELECT * FROM events LEFT JOIN finals USING (tour, tourney_id)
