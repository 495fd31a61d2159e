SELECT row_id, ht, {{integer ht}} AS height, ht IS NOT NULL AND height IS NULL AS is_bad FROM offered_players
