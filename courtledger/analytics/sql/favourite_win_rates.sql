WITH {{results}},
ranked AS (
    SELECT tour, surface, {{integer winner_rank}} AS w, {{integer loser_rank}} AS l,
           list_max(list_filter(range(32), lambda k: least(w, l) * (1::BIGINT << k) <= greatest(w, l)))::INT
               AS doublings
    FROM results WHERE w > 0 AND l > 0 AND w <> l
)
SELECT (3 - grouping(tour) - grouping(surface) - grouping(doublings))::INT AS depth, tour, surface, doublings,
       count(*) AS match_count, count(*) FILTER (w < l) AS favourite_wins,
       favourite_wins / match_count AS favourite_rate
FROM ranked GROUP BY ROLLUP (tour, surface, doublings) HAVING match_count > 0
