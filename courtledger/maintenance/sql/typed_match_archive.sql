WITH {{current_lines}},
cells AS (
    UNPIVOT (SELECT line_id,
                    COLUMNS('^(draw_size|match_num|best_of|minutes|[wl]_.*|.*_(seed|ht|age|rank|rank_points))$')
             FROM current_lines)
    ON COLUMNS(* EXCLUDE (line_id)) INTO NAME column_name VALUE cell
),
bad_cells AS (
    SELECT line_id, column_name FROM cells
    WHERE if(column_name LIKE '%age', NOT regexp_full_match(cell, '[0-9]+(\.[0-9]+)?'), {{integer cell}} IS NULL)
    UNION ALL
    SELECT line_id, 'tourney_date' FROM current_lines WHERE {{compact_date tourney_date}} IS NULL
),
bad_lines AS (SELECT line_id, string_agg(column_name, ',' ORDER BY column_name) AS names FROM bad_cells GROUP BY 1)
SELECT line_id, tour, if(names IS NULL, 'archived', 'quarantined') AS status, coalesce(names, '') AS bad_columns,
       year({{compact_date c.tourney_date}})::INT AS season, {{compact_date c.tourney_date}} AS tourney_date,
       {{integer minutes}} AS minutes, {{integer winner_ht}} AS winner_ht,
       if(regexp_full_match(winner_age, '[0-9]+(\.[0-9]+)?'), try_cast(winner_age AS DOUBLE), NULL) AS winner_age,
       {{integer w_ace}} AS w_ace
FROM current_lines c LEFT JOIN bad_lines USING (line_id)
