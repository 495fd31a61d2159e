WITH {{file_records}}
SELECT tour, file_path, record_no, tourney_id, tourney_name, tourney_date, winner_name, loser_name, score
FROM file_records
