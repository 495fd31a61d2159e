origins AS (
    SELECT * FROM feed
    QUALIFY place = min(place) OVER (PARTITION BY tourney_id, winner_name, loser_name)
)
