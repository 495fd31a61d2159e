WITH {{feed}}, {{appearances}}
SELECT name, hand, {{integer ht}} AS ht, ioc, line_id AS first_line_id
FROM appearances ANTI JOIN stored_players USING (name, ioc)
WHERE name IS NOT NULL AND ioc IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY name, ioc ORDER BY line_id, lost) = 1
