WITH {{feed}}, {{appearances}},
latest AS (
    SELECT name, ioc, min([line_id, lost::INT]) AS first_seen,
           last(hand ORDER BY line_id, lost) FILTER (hand IS NOT NULL) AS hand,
           last({{integer ht}} ORDER BY line_id, lost) FILTER ({{integer ht}} IS NOT NULL) AS ht
    FROM appearances WHERE name IS NOT NULL AND ioc IS NOT NULL GROUP BY name, ioc
)
SELECT s.id, name, coalesce(l.hand, s.hand) AS hand, coalesce(l.ht, s.ht) AS ht, ioc,
       if(coalesce(l.hand, s.hand) IS DISTINCT FROM s.hand OR coalesce(l.ht, s.ht) IS DISTINCT FROM s.ht,
          'updated', 'unchanged') AS outcome
FROM stored_players s LEFT JOIN latest l USING (name, ioc)
UNION ALL
SELECT (SELECT coalesce(max(id), 0) FROM stored_players) + row_number() OVER (ORDER BY first_seen),
       name, hand, ht, ioc, 'inserted'
FROM latest ANTI JOIN stored_players USING (name, ioc)
