first_offers AS (
    SELECT * FROM offered_players ANTI JOIN stored_players USING (name, ioc)
    WHERE name IS NOT NULL AND ioc IS NOT NULL
    QUALIFY row_id = min(row_id) OVER (PARTITION BY name, ioc)
),
bad_players AS (FROM first_offers WHERE ht IS NOT NULL AND {{integer ht}} IS NULL),
new_players AS (
    SELECT *, (SELECT coalesce(max(id), 0) FROM stored_players) + row_number() OVER (ORDER BY row_id) AS id
    FROM first_offers WHERE NOT EXISTS (FROM bad_players)
)
