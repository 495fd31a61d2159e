WITH {{feed}}, {{match_load_alone}}
SELECT * FROM matches_after
