{{csv_records}},
named_cells AS (
    SELECT split_part(r.file_path, '/', 1) AS tour, r.file_path, r.record_no,
           unnest(h.cells) AS header, unnest(r.cells) AS cell
    FROM csv_records r JOIN csv_records h ON h.file_path = r.file_path AND h.record_no = 0
    WHERE r.selected AND r.record_no > 0
),
file_records AS (
    SELECT * RENAME (
        w_1stIn AS w_1stin, w_1stWon AS w_1stwon, w_2ndWon AS w_2ndwon,
        w_SvGms AS w_svgms, w_bpSaved AS w_bpsaved, w_bpFaced AS w_bpfaced,
        l_1stIn AS l_1stin, l_1stWon AS l_1stwon, l_2ndWon AS l_2ndwon,
        l_SvGms AS l_svgms, l_bpSaved AS l_bpsaved, l_bpFaced AS l_bpfaced
    )
    FROM (
        PIVOT (SELECT * REPLACE ({{unless_marker cell}} AS cell) FROM named_cells)
        ON header IN {{csv_headers , 'remarks'}} USING min(cell) GROUP BY tour, file_path, record_no
    )
)
