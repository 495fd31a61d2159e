quotes AS (
    SELECT *, least(player_a, player_b) AS first_id, greatest(player_a, player_b) AS second_id,
           if(player_a < player_b, price_a, price_b) AS first_price,
           if(player_a < player_b, price_b, price_a) AS second_price,
           {tour: tour, tourney_id: tourney_id, match_num: match_num, first_id: first_id, second_id: second_id}
               AS market
    FROM match_odds
    WHERE COLUMNS(*) IS NOT NULL AND player_a <> player_b AND quoted_at < starts_at
      AND isfinite(price_a) AND isfinite(price_b) AND price_a > 1 AND price_b > 1
)
