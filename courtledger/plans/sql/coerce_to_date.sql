SELECT row_id, tourney_start_date, {{written_date tourney_start_date}} AS day FROM offered_tournaments
