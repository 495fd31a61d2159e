{{file_records}},
feed AS (
    SELECT *, (tour = 'atp')::INT AS tour_no, row_number() OVER (ORDER BY tour = 'atp', file_path, record_no) AS place
    FROM file_records
)
