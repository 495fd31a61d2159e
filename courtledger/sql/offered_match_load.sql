new_matches AS (
    SELECT (SELECT coalesce(max(id), 0) FROM stored_matches) + row_number() OVER (ORDER BY row_id) AS id,
           tourney_id, winner_id, loser_id, NULL::VARCHAR AS winner_entry, NULL::VARCHAR AS loser_entry,
           winner_name, loser_name, score
    FROM (
        SELECT * FROM offered_matches ANTI JOIN stored_matches USING (tourney_id, winner_id, loser_id)
        WHERE tourney_id IS NOT NULL AND winner_id IS NOT NULL AND loser_id IS NOT NULL
        QUALIFY row_id = min(row_id) OVER (PARTITION BY tourney_id, winner_id, loser_id)
    )
)
