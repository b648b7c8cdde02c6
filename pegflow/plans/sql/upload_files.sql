-- Uploaded files as their non-empty lines.
SELECT file_id, upload_id, file_name,
       [line FOR line IN regexp_split_to_array(coalesce(csv_text, ''), '\r?\n') IF line <> ''] AS lines
FROM report_uploads
