WITH {{current_lines}}
SELECT line_id, tourney_id, winner_name, loser_name, round, score,
       row_number() OVER meetings AS meeting_no, first(line_id) OVER meetings AS first_line_id
FROM current_lines WHERE winner_name IS NOT NULL AND loser_name IS NOT NULL
WINDOW meetings AS (PARTITION BY tourney_id, winner_name, loser_name ORDER BY place)
QUALIFY meeting_no > 1
