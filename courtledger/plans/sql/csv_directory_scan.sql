WITH {{file_records}}
SELECT * EXCLUDE (remarks) FROM file_records
