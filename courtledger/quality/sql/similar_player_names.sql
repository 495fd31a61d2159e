-- DuckDB's own edit distance counts bytes, so one edit is stated as the removal of one code point.
WITH names AS (SELECT id, name, ioc, lower(name) AS whole FROM stored_players),
cuts AS (
    SELECT id, ioc, cut, whole[:cut - 1] || whole[cut + 1:] AS rest
    FROM (SELECT *, unnest(range(1, length(whole) + 1)) AS cut FROM names)
),
near AS (
    SELECT a.id AS one, b.id AS other FROM names a JOIN names b USING (ioc, whole)
    UNION SELECT a.id, b.id FROM cuts a JOIN cuts b USING (ioc, cut, rest)
    UNION SELECT least(a.id, b.id), greatest(a.id, b.id) FROM cuts a JOIN names b ON b.ioc = a.ioc AND b.whole = a.rest
)
SELECT a.id AS low_id, b.id AS high_id, a.ioc, a.name AS low_name, b.name AS high_name,
       (a.whole <> b.whole)::INT AS distance
FROM near JOIN names a ON a.id = one JOIN names b ON b.id = other WHERE one < other
