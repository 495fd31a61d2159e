WITH {{csv_records}},
headers AS (
    SELECT f.file_path, f.selected, coalesce(h.cells, []) AS names
    FROM csv_files f LEFT JOIN csv_records h ON h.file_path = f.file_path AND h.record_no = 0
)
SELECT h.file_path, h.selected, len(names)::INT AS header_fields, count(r.record_no) AS records,
       count(*) FILTER (len(r.cells) < len(names)) AS short_records,
       count(*) FILTER (len(r.cells) > len(names)) AS long_records,
       coalesce(list_sort([
           'tourney_id', 'tourney_name', 'surface', 'draw_size', 'tourney_level', 'tourney_date',
           'winner_seed', 'winner_entry', 'winner_name', 'winner_hand', 'winner_ht', 'winner_ioc',
           'loser_seed', 'loser_entry', 'loser_name', 'loser_hand', 'loser_ht', 'loser_ioc', 'score'
       ]).list_filter(lambda name: NOT list_contains(names, name)).array_to_string(','), '') AS missing_required,
       len(list_filter(names, lambda name: name NOT IN {{csv_headers}}))::INT AS unknown_fields,
       missing_required = '' AND long_records = 0 AS complete
FROM headers h LEFT JOIN csv_records r ON r.file_path = h.file_path AND r.record_no > 0
GROUP BY h.file_path, h.selected, names
