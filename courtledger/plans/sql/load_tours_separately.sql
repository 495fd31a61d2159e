WITH both_tours AS (WITH {{feed}} FROM feed),
first_run AS (
    WITH feed AS (FROM both_tours WHERE tour = 'atp'), {{empty_warehouse}}, {{full_run}} {{tables_after}}
),
second_run AS (
    WITH feed AS (FROM both_tours WHERE tour = 'wta'), {{warehouse_after_first_run}}, {{full_run}} {{tables_after}}
)
SELECT s.table_name, s.id, s.name, s.ioc, s.tourney_id, s.winner_id, s.loser_id, if(f.id IS NULL, 2, 1) AS run_no
FROM second_run s LEFT JOIN first_run f ON f.table_name = s.table_name AND f.id = s.id
