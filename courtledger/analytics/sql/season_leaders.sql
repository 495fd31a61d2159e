WITH {{results}},
records AS (
    SELECT tour, year(day)::INT AS season, source_id, count(*) FILTER (won) AS wins,
           count(*) FILTER (NOT won) AS losses, count(*) FILTER (won AND round = 'F') AS titles
    FROM sides GROUP BY ALL
)
SELECT tour, season,
       (row_number() OVER (PARTITION BY tour, season ORDER BY wins DESC, losses, source_id))::INT AS place,
       source_id, wins, losses, titles
FROM records QUALIFY place <= 10
