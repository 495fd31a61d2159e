{{player_load}},
{{tournament_load}},
{{match_load}}
