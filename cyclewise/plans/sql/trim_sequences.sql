SELECT request_id, CAST(len(steps) AS INTEGER) AS n_steps, steps FROM (SELECT request_id, CASE WHEN sensor_data IS NULL THEN NULL ELSE sensor_data[GREATEST(len(sensor_data) - COALESCE(sequence_length, 30) + 1, 1):len(sensor_data)] END AS steps FROM scoring_requests)
