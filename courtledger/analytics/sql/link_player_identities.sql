WITH RECURSIVE {{feed}}, {{appearances}},
identities AS (
    SELECT if(lost, loser_id, winner_id) AS source_id, name, ioc, count(*) AS appearances FROM appearances
    WHERE source_id IS NOT NULL AND name IS NOT NULL AND ioc IS NOT NULL GROUP BY ALL
),
links AS (
    SELECT DISTINCT a.source_id AS one, b.source_id AS other FROM identities a JOIN identities b USING (name, ioc)
),
reached(source_id, other) AS (
    SELECT one, other FROM links
    UNION
    SELECT r.source_id, l.other FROM reached r JOIN links l ON l.one = r.other
)
SELECT *, count(*) OVER (PARTITION BY person_id) AS identities
FROM identities JOIN (SELECT source_id, min(other) AS person_id FROM reached GROUP BY source_id) USING (source_id)
