-- One row per data row of an uploaded file and column of its header, with the cell as text and as a number.
-- uses: upload_files
WITH split_lines AS (
    SELECT * EXCLUDE (line),
           [if(regexp_full_match(cell, '"([^"]|"")*"'), replace(cell[2:-2], '""', '"'), cell)
            FOR cell IN regexp_extract_all(line || ',', '("(?:[^"]|"")*"|[^,]*),', 1)] AS cells
    FROM (
        SELECT file_id, upload_id, file_name, generate_subscripts(lines, 1) - 1 AS row_no, unnest(lines) AS line
        FROM upload_files
    )
), headers AS (
    SELECT file_id, cells AS header, unnest(list_distinct(cells)) AS column_name FROM split_lines WHERE row_no = 0
)
SELECT file_id, row_no, upload_id, file_name, column_name,
       nullif(cells[list_position(header, column_name)], '') AS cell,
       if(regexp_full_match(cell, ' *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)? *'),
          TRY_CAST(trim(cell) AS DOUBLE), 0) AS number
FROM split_lines JOIN headers USING (file_id)
WHERE row_no > 0
