unseen_tournaments AS (
    SELECT * FROM feed ANTI JOIN tournaments_before USING (tourney_id)
    WHERE tourney_id IS NOT NULL AND tourney_name IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY tourney_id ORDER BY place) = 1
),
tournaments_accepted AS (
    SELECT (FROM players_accepted) AND count(draw_size) = count({{integer draw_size}}) FROM unseen_tournaments
),
new_tournaments AS (
    SELECT (SELECT coalesce(max(id), 0) FROM tournaments_before) + row_number() OVER (ORDER BY place) AS id,
           tourney_id, tourney_name, surface, {{integer draw_size}} AS draw_size, tourney_level,
           {{compact_date t.tourney_date}} AS tourney_date, {{compact_date t.tourney_date}} AS tourney_start_date
    FROM unseen_tournaments t WHERE (FROM tournaments_accepted)
),
tournaments_after AS (FROM tournaments_before UNION ALL FROM new_tournaments)
