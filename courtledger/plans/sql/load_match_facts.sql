WITH {{file_feed}}, {{match_load_alone}}
SELECT * FROM matches_after
