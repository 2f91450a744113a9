WITH r AS (SELECT file_name, line_no, regexp_replace(line, '^[\x{FEFF} \t\r]+|[ \t\r]+$', '', 'g') AS text FROM sensor_lines WHERE regexp_extract(file_name, '([^/]*)$', 1) LIKE 'RUL\_%' ESCAPE '\'),
n AS (SELECT file_name, text, CAST(row_number() OVER (PARTITION BY file_name ORDER BY line_no) AS INTEGER) AS unit_number FROM r WHERE text <> '')
SELECT file_name, regexp_replace(file_name, '(^|/)RUL_([^/]*)$', '\1test_\2') AS test_file, unit_number, CAST(text AS INTEGER) AS true_rul FROM n WHERE regexp_full_match(text, '^[+-]?[0-9]+$')
