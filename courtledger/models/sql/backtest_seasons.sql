WITH {{results}}
SELECT year(day)::INT AS season, (sum(count(*)) OVER (ORDER BY season) - count(*))::BIGINT AS train_matches,
       count(*) AS test_matches,
       avg(CASE WHEN {{integer winner_rank}} < {{integer loser_rank}} THEN 1
                WHEN {{integer winner_rank}} > {{integer loser_rank}} THEN 0 ELSE 0.5 END) AS rank_accuracy
FROM results GROUP BY season QUALIFY train_matches > 0
