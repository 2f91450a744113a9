WITH t AS (SELECT file_name, line_no, line, CASE WHEN regexp_extract(file_name, '([^/]*)$', 1) LIKE 'train\_%' ESCAPE '\' THEN 'train' WHEN regexp_extract(file_name, '([^/]*)$', 1) LIKE 'test\_%' ESCAPE '\' THEN 'test' WHEN regexp_extract(file_name, '([^/]*)$', 1) LIKE 'RUL\_%' ESCAPE '\' THEN 'RUL' END AS kind,
  regexp_extract_all(regexp_replace(regexp_replace(line, '^\x{FEFF}', ''), '\r+$', ''), '[^ \t]+') AS tok FROM sensor_lines)
SELECT file_name, line_no, kind AS split, CAST(tok[1] AS INTEGER) AS unit_number, CAST(tok[2] AS INTEGER) AS time_cycles, CASE WHEN regexp_full_match(tok[3], '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(tok[3] AS DOUBLE) END AS op_setting_1, CASE WHEN regexp_full_match(tok[4], '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(tok[4] AS DOUBLE) END AS op_setting_2, CASE WHEN regexp_full_match(tok[5], '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(tok[5] AS DOUBLE) END AS op_setting_3, CASE WHEN regexp_full_match(tok[6], '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(tok[6] AS DOUBLE) END AS sensor_1, CASE WHEN regexp_full_match(tok[7], '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(tok[7] AS DOUBLE) END AS sensor_2, CASE WHEN regexp_full_match(tok[8], '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(tok[8] AS DOUBLE) END AS sensor_3, CASE WHEN regexp_full_match(tok[9], '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(tok[9] AS DOUBLE) END AS sensor_4, CASE WHEN regexp_full_match(tok[10], '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(tok[10] AS DOUBLE) END AS sensor_5, CASE WHEN regexp_full_match(tok[11], '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(tok[11] AS DOUBLE) END AS sensor_6, CASE WHEN regexp_full_match(tok[12], '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(tok[12] AS DOUBLE) END AS sensor_7, CASE WHEN regexp_full_match(tok[13], '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(tok[13] AS DOUBLE) END AS sensor_8, CASE WHEN regexp_full_match(tok[14], '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(tok[14] AS DOUBLE) END AS sensor_9, CASE WHEN regexp_full_match(tok[15], '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(tok[15] AS DOUBLE) END AS sensor_10, CASE WHEN regexp_full_match(tok[16], '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(tok[16] AS DOUBLE) END AS sensor_11, CASE WHEN regexp_full_match(tok[17], '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(tok[17] AS DOUBLE) END AS sensor_12, CASE WHEN regexp_full_match(tok[18], '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(tok[18] AS DOUBLE) END AS sensor_13, CASE WHEN regexp_full_match(tok[19], '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(tok[19] AS DOUBLE) END AS sensor_14, CASE WHEN regexp_full_match(tok[20], '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(tok[20] AS DOUBLE) END AS sensor_15, CASE WHEN regexp_full_match(tok[21], '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(tok[21] AS DOUBLE) END AS sensor_16, CASE WHEN regexp_full_match(tok[22], '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(tok[22] AS DOUBLE) END AS sensor_17, CASE WHEN regexp_full_match(tok[23], '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(tok[23] AS DOUBLE) END AS sensor_18, CASE WHEN regexp_full_match(tok[24], '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(tok[24] AS DOUBLE) END AS sensor_19, CASE WHEN regexp_full_match(tok[25], '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(tok[25] AS DOUBLE) END AS sensor_20, CASE WHEN regexp_full_match(tok[26], '^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$') THEN TRY_CAST(tok[26] AS DOUBLE) END AS sensor_21
FROM t WHERE kind IN ('train', 'test') AND len(tok) = 26 AND regexp_full_match(tok[1], '^[+-]?[0-9]+$') AND regexp_full_match(tok[2], '^[+-]?[0-9]+$')
