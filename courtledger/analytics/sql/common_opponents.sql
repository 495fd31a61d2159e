WITH {{results}},
slim AS (SELECT line_id, won, source_id, opponent_id, day FROM sides),
faced AS (
    SELECT s.line_id, h.opponent_id,
           count(*) FILTER (s.won AND h.won) AS winner_wins, count(*) FILTER (s.won AND NOT h.won) AS winner_losses,
           count(*) FILTER (NOT s.won AND h.won) AS loser_wins,
           count(*) FILTER (NOT s.won AND NOT h.won) AS loser_losses
    FROM slim s JOIN slim h ON h.source_id = s.source_id AND h.day < s.day
    GROUP BY s.line_id, h.opponent_id HAVING bool_or(s.won) AND bool_or(NOT s.won)
)
SELECT line_id, count(opponent_id) AS shared_opponents, coalesce(sum(COLUMNS('_(wins|losses)$')), 0)::BIGINT
FROM results LEFT JOIN faced USING (line_id) GROUP BY line_id
