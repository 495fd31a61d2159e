SELECT * REPLACE (if(isnan(draw_size), NULL, draw_size) AS draw_size) FROM offered_tournaments
