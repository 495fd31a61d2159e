WITH {{feed}}
SELECT tourney_id, count(*) AS feed_rows, count(DISTINCT tour)::INT AS tours,
       count(DISTINCT [tourney_name, surface, draw_size, tourney_level, tourney_date]) AS variants,
       concat_ws(',',
           if(count(DISTINCT [tourney_name]) > 1, 'tourney_name', NULL),
           if(count(DISTINCT [surface]) > 1, 'surface', NULL),
           if(count(DISTINCT [draw_size]) > 1, 'draw_size', NULL),
           if(count(DISTINCT [tourney_level]) > 1, 'tourney_level', NULL),
           if(count(DISTINCT [tourney_date]) > 1, 'tourney_date', NULL)) AS differing,
       first(line_id ORDER BY place) FILTER (tourney_name IS NOT NULL) AS kept_line_id
FROM feed WHERE tourney_id IS NOT NULL
GROUP BY tourney_id HAVING tours > 1 OR variants > 1
