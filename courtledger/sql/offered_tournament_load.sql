unseen_tournaments AS (
    SELECT * REPLACE (if(isnan(draw_size), NULL, trunc(draw_size)) AS draw_size)
    FROM offered_tournaments ANTI JOIN stored_tournaments USING (tourney_id)
    WHERE tourney_id IS NOT NULL AND tourney_name IS NOT NULL
    QUALIFY row_id = min(row_id) OVER (PARTITION BY tourney_id)
),
bad_tournaments AS (FROM unseen_tournaments WHERE draw_size NOT BETWEEN -2147483648 AND 2147483647),
new_tournaments AS (
    SELECT (SELECT coalesce(max(id), 0) FROM stored_tournaments) + row_number() OVER (ORDER BY row_id) AS id,
           tourney_id, tourney_name, surface, try_cast(draw_size AS INTEGER), NULL::VARCHAR,
           {{compact_date tourney_date::VARCHAR}}, {{written_date tourney_start_date}}
    FROM unseen_tournaments WHERE NOT EXISTS (FROM bad_tournaments)
)
