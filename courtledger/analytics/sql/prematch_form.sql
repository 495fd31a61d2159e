WITH {{results}},
slim AS (SELECT line_id, won, source_id, opponent_id, surface, day FROM sides)
SELECT s.line_id, if(s.won, 'winner', 'loser') AS side, s.source_id,
       count(h.day) AS prior_matches, count(*) FILTER (h.won) AS prior_wins,
       count(*) FILTER (s.day - h.day <= 364) AS recent_matches,
       count(*) FILTER (s.day - h.day <= 364 AND h.won) AS recent_wins,
       count(*) FILTER (h.surface = s.surface) AS surface_matches,
       count(*) FILTER (h.surface = s.surface AND h.won) AS surface_wins,
       count(*) FILTER (h.opponent_id = s.opponent_id) AS h2h_matches,
       count(*) FILTER (h.opponent_id = s.opponent_id AND h.won) AS h2h_wins,
       min(s.day - h.day)::INT AS days_rested
FROM slim s LEFT JOIN slim h ON h.source_id = s.source_id AND h.day < s.day
GROUP BY s.line_id, s.won, s.source_id
