SELECT name, hand, ht, ioc, min(row_id) AS row_id FROM offered_players GROUP BY ALL
