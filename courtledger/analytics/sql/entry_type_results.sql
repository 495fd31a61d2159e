WITH sides AS (
    SELECT tourney_level, unnest([true, false]) AS won,
           unnest([winner_entry, loser_entry]) AS entry_type, unnest([loser_entry, winner_entry]) AS faced
    FROM stored_matches LEFT JOIN stored_tournaments USING (tourney_id) WHERE winner_id <> loser_id
)
SELECT tourney_level, entry_type, count(*) FILTER (won) AS wins, count(*) FILTER (NOT won) AS losses,
       wins / count(*) AS win_rate, count(*) FILTER (faced IS NULL) AS against_direct,
       count(*) FILTER (won AND faced IS NULL) / nullif(against_direct, 0) AS win_rate_against_direct
FROM sides GROUP BY tourney_level, entry_type
