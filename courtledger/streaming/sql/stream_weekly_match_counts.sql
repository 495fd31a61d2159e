WITH {{feed}}
SELECT tour, date_trunc('week', {{compact_date tourney_date}})::DATE AS week_start, count(*) AS line_count,
       count(*) FILTER (tourney_id IS NULL OR match_num IS NULL) AS unidentified,
       count(DISTINCT [tourney_id, match_num]) FILTER (tourney_id IS NOT NULL AND match_num IS NOT NULL) AS match_count,
       line_count - unidentified - match_count AS resent
FROM feed GROUP BY tour, week_start
