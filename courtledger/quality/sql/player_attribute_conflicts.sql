WITH {{feed}}, {{appearances}}
SELECT name, ioc, count(*) AS appearances, count(DISTINCT [hand, ht]) AS variants,
       first(hand ORDER BY tour_no, lost, line_id) AS kept_hand, first(ht ORDER BY tour_no, lost, line_id) AS kept_ht,
       min({{integer ht}}) AS min_ht, max({{integer ht}}) AS max_ht,
       kept_ht IS NULL AND min_ht IS NOT NULL AS height_lost
FROM appearances WHERE name IS NOT NULL AND ioc IS NOT NULL
GROUP BY name, ioc HAVING variants > 1
