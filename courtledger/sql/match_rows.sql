match_rows AS (
    SELECT tourney_id, winner_seed, winner_entry, winner_name, loser_seed, loser_entry, loser_name, score,
           min(place) AS place
    FROM feed GROUP BY ALL
)
