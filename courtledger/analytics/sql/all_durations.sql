WITH {{current_lines}}
SELECT tour, surface, best_of, list({{integer minutes}}) AS durations
FROM current_lines WHERE {{integer minutes}} > 0 GROUP BY ALL
