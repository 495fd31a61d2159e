{{appearances}},
unseen_players AS (
    SELECT name, hand, ht, ioc, [tour_no, lost::INT, place] AS place
    FROM appearances ANTI JOIN players_before USING (name, ioc)
    WHERE name IS NOT NULL AND ioc IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY name, ioc ORDER BY tour_no, lost, appearances.place) = 1
),
players_accepted AS (SELECT count(ht) = count({{integer ht}}) FROM unseen_players),
new_players AS (
    SELECT (SELECT coalesce(max(id), 0) FROM players_before) + row_number() OVER (ORDER BY place) AS id,
           name, hand, {{integer ht}} AS ht, ioc
    FROM unseen_players WHERE (FROM players_accepted)
),
players_after AS (FROM players_before UNION ALL FROM new_players)
