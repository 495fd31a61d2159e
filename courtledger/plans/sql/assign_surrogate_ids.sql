SELECT *, (SELECT coalesce(max(id), 0) FROM stored_matches) + row_number() OVER (ORDER BY row_id) AS id
FROM offered_matches
