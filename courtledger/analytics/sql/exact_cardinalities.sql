WITH {{feed}}, {{appearances}}
SELECT 2 - grouping(tour) - grouping(season) AS depth, tour, season, count(DISTINCT line_id) AS line_count,
       count(DISTINCT (name, ioc)) FILTER (name || ioc IS NOT NULL) AS players,
       count(DISTINCT (tourney_id, winner_name, loser_name))
           FILTER (tourney_id || winner_name || loser_name IS NOT NULL) AS match_keys
FROM (SELECT *, year({{compact_date tourney_date}}) AS season FROM appearances)
GROUP BY ROLLUP (tour, season)
