WITH {{results}},
islands AS (
    SELECT source_id, won, day, played,
           row_number() OVER (PARTITION BY source_id ORDER BY played)
               - row_number() OVER (PARTITION BY source_id, won ORDER BY played) AS island
    FROM sides
),
runs AS (
    SELECT source_id, won, count(*) AS size, min(played) AS began, min(day) AS first_day, max(day) AS last_day
    FROM islands GROUP BY source_id, won, island
)
SELECT source_id, sum(size)::BIGINT AS match_count, max(if(won, size, 0)) AS longest_wins,
       first(first_day ORDER BY size DESC, began) FILTER (won) AS longest_from,
       first(last_day ORDER BY size DESC, began) FILTER (won) AS longest_to,
       last(if(won, size, -size) ORDER BY began) AS current_run
FROM runs GROUP BY source_id
