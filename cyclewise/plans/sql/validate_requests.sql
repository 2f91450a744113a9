SELECT request_id, COALESCE(unit_number, 0) AS unit_number, COALESCE(sequence_length, 30) AS sequence_length, CAST(COALESCE(len(sensor_data), 0) AS INTEGER) AS n_steps,
  CASE WHEN sensor_data IS NULL OR len(sensor_data) = 0 THEN 'no_data' WHEN COALESCE(sequence_length, 30) < 1 THEN 'bad_length'
  WHEN len(sensor_data) < COALESCE(sequence_length, 30) THEN 'too_short'
  WHEN list_bool_or(list_transform(sensor_data, lambda s: s IS NULL OR len(s) <> 59)) THEN 'bad_width'
  WHEN list_bool_or(list_transform(sensor_data, lambda s: list_bool_or(list_transform(s, lambda v: v IS NULL OR (CAST(v AS VARCHAR) ILIKE '%nan'))))) THEN 'bad_value' END AS error FROM scoring_requests
