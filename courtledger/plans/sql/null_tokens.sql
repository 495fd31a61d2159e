SELECT line_id, tour, file_name, {{unless_marker COLUMNS(* EXCLUDE (line_id, tour, file_name))}} FROM match_feed
