WITH {{feed}}, {{match_rows}}
SELECT m.* EXCLUDE (place), p.id AS loser_id, p.ioc AS loser_ioc
FROM match_rows m LEFT JOIN stored_players p ON p.name = m.loser_name
