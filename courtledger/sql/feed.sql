feed AS (
    SELECT line_id, tour, (tour = 'atp')::INT AS tour_no,
           row_number() OVER (ORDER BY tour = 'atp', line_id) AS place,
           {{unless_marker COLUMNS(* EXCLUDE (line_id, tour, file_name))}}
    FROM match_feed
    WHERE tour IN ('wta', 'atp')
)
