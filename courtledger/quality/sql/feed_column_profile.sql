WITH texts AS (
    SELECT tour, column_name, cell, count(*) AS cells, cell NOT IN {{missing_markers}} AS is_value
    FROM (SELECT * EXCLUDE (line_id, file_name) FROM match_feed)
    UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(* EXCLUDE (tour))))
    GROUP BY tour, column_name, cell
)
SELECT tour, column_name,
       sum(if(cell IS NULL, cells, 0))::BIGINT AS null_cells,
       sum(if(NOT is_value, cells, 0))::BIGINT AS marker_cells,
       sum(if(is_value, cells, 0))::BIGINT AS value_cells,
       sum(if({{integer cell}} IS NULL, 0, cells))::BIGINT AS integer_cells,
       count(*) FILTER (is_value) AS distinct_values,
       (max(length(cell)) FILTER (is_value))::INT AS max_length,
       first(cell ORDER BY cells DESC, cell) FILTER (is_value) AS top_value,
       max(if(is_value, cells, 0)) AS top_count
FROM texts GROUP BY tour, column_name
