WITH {{results}}
SELECT line_id, least(winner_id, loser_id) AS first_id, greatest(winner_id, loser_id) AS second_id,
       winner_id < loser_id AS first_won
FROM results WHERE day >= DATE '2023-01-01'
