WITH {{results}},
islands AS (
    SELECT source_id, if(won, winner_ioc, loser_ioc) AS ioc, day, played,
           row_number() OVER (PARTITION BY source_id ORDER BY played)
               - row_number() OVER (PARTITION BY source_id, ioc ORDER BY played) AS island
    FROM sides WHERE ioc IS NOT NULL
)
SELECT source_id, (row_number() OVER career)::INT AS spell_no, ioc, min(day) AS valid_from,
       lead(min(day)) OVER career AS valid_to, count(*) AS appearances
FROM islands GROUP BY source_id, ioc, island
WINDOW career AS (PARTITION BY source_id ORDER BY min(played))
