WITH survivors AS (
    SELECT id, min(id) OVER (
        PARTITION BY ioc, trim(regexp_replace(lower(strip_accents(name)), '[\s\p{Z}]+', ' ', 'g'))
    ) AS survivor
    FROM stored_players
)
SELECT min(m.id) AS id, m.tourney_id,
       coalesce(w.survivor, m.winner_id) AS winner_id, coalesce(l.survivor, m.loser_id) AS loser_id,
       first(m.score ORDER BY m.id) AS score, count(*) AS merged_rows
FROM stored_matches m
LEFT JOIN survivors w ON w.id = m.winner_id
LEFT JOIN survivors l ON l.id = m.loser_id
GROUP BY 2, 3, 4
