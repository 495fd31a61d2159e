WITH {{results}},
ranked AS (SELECT *, {{integer if(won, winner_rank, loser_rank)}} AS own_rank FROM sides)
SELECT source_id, count(*) FILTER (won) AS wins, count(*) FILTER (NOT won) AS losses, max(day) AS last_day,
       last(own_rank ORDER BY played) FILTER (own_rank IS NOT NULL) AS latest_rank
FROM ranked GROUP BY source_id
