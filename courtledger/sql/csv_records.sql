csv_files AS (
    SELECT file_path, regexp_full_match(file_path, '(wta|atp)/[^/]*\.csv') AS selected,
           regexp_extract_all(
               regexp_replace(file_text, '^\x{FEFF}', '') || chr(10),
               '(?:"(?:[^"]|"")*")?[^,\n]*(?:,(?:"(?:[^"]|"")*")?[^,\n]*)*\n'
           ).list_transform(lambda line: regexp_replace(line, '\r?\n$', ''))
            .list_filter(lambda line: line <> '') AS lines
    FROM feed_files
),
csv_records AS (
    SELECT file_path, selected, record_no,
           list_transform(
               regexp_extract_all(',' || line, ',((?:"(?:[^"]|"")*")?[^,]*)', 1),
               lambda cell: if(cell LIKE '"%', replace(cell[2:-2], '""', '"'), cell)
           ) AS cells
    FROM (SELECT file_path, selected, unnest(lines) AS line, unnest(range(len(lines))) AS record_no FROM csv_files)
)
