WITH {{feed}}, {{empty_warehouse}}, {{full_run}}
SELECT table_name, id, name, ioc, tourney_id, winner_id, loser_id FROM ({{tables_after}})
