WITH {{feed}}, {{match_rows}}
SELECT m.* EXCLUDE (place), p.id AS winner_id, p.ioc AS winner_ioc
FROM match_rows m LEFT JOIN stored_players p ON p.name = m.winner_name
