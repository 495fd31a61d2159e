WITH screened AS (
    SELECT *, CASE WHEN name IS NULL OR ioc IS NULL THEN 'null_key'
                   WHEN ht IS NOT NULL AND {{integer ht}} IS NULL THEN 'bad_height' END AS reason
    FROM offered_players
),
inserted AS (
    SELECT * FROM screened ANTI JOIN stored_players USING (name, ioc)
    WHERE reason IS NULL
    QUALIFY row_id = min(row_id) OVER (PARTITION BY name, ioc)
)
SELECT row_id, 'inserted' AS outcome,
       (SELECT coalesce(max(id), 0) FROM stored_players) + row_number() OVER (ORDER BY row_id) AS id,
       name, hand, {{integer ht}} AS ht, ioc, NULL::VARCHAR AS raw_ht
FROM inserted
UNION ALL
SELECT row_id, reason, NULL, name, hand, NULL, ioc, ht FROM screened WHERE reason IS NOT NULL
