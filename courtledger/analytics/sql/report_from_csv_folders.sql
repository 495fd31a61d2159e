WITH {{file_records}},
match_feed AS (
    SELECT row_number() OVER (ORDER BY modified_at, file_path, record_no) AS line_id, file_path AS file_name,
           r.* EXCLUDE (file_path, record_no, remarks)
    FROM file_records r JOIN feed_files USING (file_path)
),
{{results}}, {{empty_warehouse}}, {{full_run}},
stored AS (
    SELECT id, count(*) FILTER (won) AS wins, count(*) FILTER (NOT won) AS losses,
           count(DISTINCT other) FILTER (other <> id) AS opponents
    FROM (
        SELECT unnest([winner_id, loser_id]) AS id, unnest([loser_id, winner_id]) AS other, unnest([true, false]) AS won
        FROM matches_after
    )
    GROUP BY id
),
landed AS (
    SELECT if(won, winner_name, loser_name) AS name, if(won, winner_ioc, loser_ioc) AS ioc, max(day) AS last_day,
           count(*) FILTER (won) AS wins, count(*) FILTER (NOT won) AS losses,
           count(*) FILTER (won AND round = 'F') AS titles
    FROM sides GROUP BY ALL
)
SELECT id, name, ioc, coalesce(stored.wins, 0) AS stored_wins, coalesce(stored.losses, 0) AS stored_losses,
       coalesce(opponents, 0) AS opponents, coalesce(landed.wins, 0) AS wins, coalesce(landed.losses, 0) AS losses,
       coalesce(titles, 0) AS titles, last_day
FROM players_after LEFT JOIN stored USING (id) LEFT JOIN landed USING (name, ioc)
