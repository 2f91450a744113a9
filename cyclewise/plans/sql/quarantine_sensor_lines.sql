WITH t AS (SELECT file_name, line_no, line, CASE WHEN regexp_extract(file_name, '([^/]*)$', 1) LIKE 'train\_%' ESCAPE '\' THEN 'train' WHEN regexp_extract(file_name, '([^/]*)$', 1) LIKE 'test\_%' ESCAPE '\' THEN 'test' WHEN regexp_extract(file_name, '([^/]*)$', 1) LIKE 'RUL\_%' ESCAPE '\' THEN 'RUL' END AS kind,
  regexp_extract_all(regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r+$', ''), '[^ \t]+') AS tok FROM sensor_lines)
SELECT file_name, line_no, line, reason FROM (SELECT *, CASE WHEN len(tok) = 0 THEN NULL
  WHEN kind IN ('train', 'test') AND len(tok) <> 26 THEN 'token_count'
  WHEN kind IN ('train', 'test') AND NOT (regexp_full_match(tok[1], '^[+-]?[0-9]+$') AND regexp_full_match(tok[2], '^[+-]?[0-9]+$')) THEN 'bad_key'
  WHEN kind = 'RUL' AND NOT (len(tok) = 1 AND regexp_full_match(tok[1], '^[+-]?[0-9]+$')) THEN 'bad_truth' END AS reason FROM t) WHERE reason IS NOT NULL
