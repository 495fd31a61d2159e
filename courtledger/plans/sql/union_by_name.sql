SELECT * FROM stored_matches UNION ALL BY NAME SELECT * FROM legacy_matches
