appearances AS (
    SELECT *, false AS lost, winner_name AS name, winner_hand AS hand, winner_ht AS ht, winner_ioc AS ioc FROM feed
    UNION ALL
    SELECT *, true, loser_name, loser_hand, loser_ht, loser_ioc FROM feed
)
