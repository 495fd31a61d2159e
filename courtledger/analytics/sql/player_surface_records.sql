WITH sides AS (
    SELECT unnest([winner_id, loser_id]) AS player_id, unnest([true, false]) AS won, tourney_id, surface, tourney_date
    FROM stored_matches LEFT JOIN stored_tournaments USING (tourney_id) WHERE winner_id <> loser_id
),
scoped AS (
    SELECT *, false AS career FROM sides UNION ALL SELECT * REPLACE (NULL AS surface), true FROM sides
)
SELECT player_id, career, surface, name, ioc, count(*) FILTER (won) AS wins, count(*) FILTER (NOT won) AS losses,
       wins / count(*) AS win_rate, count(DISTINCT tourney_id) AS tournaments,
       min(tourney_date) AS first_date, max(tourney_date) AS last_date
FROM scoped LEFT JOIN stored_players ON id = player_id GROUP BY player_id, career, surface, name, ioc
