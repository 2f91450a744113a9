WITH cur AS (
  SELECT * EXCLUDE (rn_) FROM (
    SELECT reading_id, fleet, split, unit_number, time_cycles,
      CASE WHEN (CAST(op_setting_1 AS VARCHAR) ILIKE '%nan') THEN NULL ELSE op_setting_1 END AS op_setting_1,
      CASE WHEN (CAST(op_setting_2 AS VARCHAR) ILIKE '%nan') THEN NULL ELSE op_setting_2 END AS op_setting_2,
      CASE WHEN (CAST(op_setting_3 AS VARCHAR) ILIKE '%nan') THEN NULL ELSE op_setting_3 END AS op_setting_3,
      CASE WHEN (CAST(sensor_1 AS VARCHAR) ILIKE '%nan') THEN NULL ELSE sensor_1 END AS sensor_1,
      CASE WHEN (CAST(sensor_2 AS VARCHAR) ILIKE '%nan') THEN NULL ELSE sensor_2 END AS sensor_2,
      CASE WHEN (CAST(sensor_3 AS VARCHAR) ILIKE '%nan') THEN NULL ELSE sensor_3 END AS sensor_3,
      CASE WHEN (CAST(sensor_4 AS VARCHAR) ILIKE '%nan') THEN NULL ELSE sensor_4 END AS sensor_4,
      CASE WHEN (CAST(sensor_5 AS VARCHAR) ILIKE '%nan') THEN NULL ELSE sensor_5 END AS sensor_5,
      CASE WHEN (CAST(sensor_6 AS VARCHAR) ILIKE '%nan') THEN NULL ELSE sensor_6 END AS sensor_6,
      CASE WHEN (CAST(sensor_7 AS VARCHAR) ILIKE '%nan') THEN NULL ELSE sensor_7 END AS sensor_7,
      CASE WHEN (CAST(sensor_8 AS VARCHAR) ILIKE '%nan') THEN NULL ELSE sensor_8 END AS sensor_8,
      CASE WHEN (CAST(sensor_9 AS VARCHAR) ILIKE '%nan') THEN NULL ELSE sensor_9 END AS sensor_9,
      CASE WHEN (CAST(sensor_10 AS VARCHAR) ILIKE '%nan') THEN NULL ELSE sensor_10 END AS sensor_10,
      CASE WHEN (CAST(sensor_11 AS VARCHAR) ILIKE '%nan') THEN NULL ELSE sensor_11 END AS sensor_11,
      CASE WHEN (CAST(sensor_12 AS VARCHAR) ILIKE '%nan') THEN NULL ELSE sensor_12 END AS sensor_12,
      CASE WHEN (CAST(sensor_13 AS VARCHAR) ILIKE '%nan') THEN NULL ELSE sensor_13 END AS sensor_13,
      CASE WHEN (CAST(sensor_14 AS VARCHAR) ILIKE '%nan') THEN NULL ELSE sensor_14 END AS sensor_14,
      CASE WHEN (CAST(sensor_15 AS VARCHAR) ILIKE '%nan') THEN NULL ELSE sensor_15 END AS sensor_15,
      CASE WHEN (CAST(sensor_16 AS VARCHAR) ILIKE '%nan') THEN NULL ELSE sensor_16 END AS sensor_16,
      CASE WHEN (CAST(sensor_17 AS VARCHAR) ILIKE '%nan') THEN NULL ELSE sensor_17 END AS sensor_17,
      CASE WHEN (CAST(sensor_18 AS VARCHAR) ILIKE '%nan') THEN NULL ELSE sensor_18 END AS sensor_18,
      CASE WHEN (CAST(sensor_19 AS VARCHAR) ILIKE '%nan') THEN NULL ELSE sensor_19 END AS sensor_19,
      CASE WHEN (CAST(sensor_20 AS VARCHAR) ILIKE '%nan') THEN NULL ELSE sensor_20 END AS sensor_20,
      CASE WHEN (CAST(sensor_21 AS VARCHAR) ILIKE '%nan') THEN NULL ELSE sensor_21 END AS sensor_21,
      received_at,
      row_number() OVER (PARTITION BY unit_number, time_cycles ORDER BY received_at DESC, reading_id DESC) AS rn_
    FROM engine_readings
  ) WHERE rn_ = 1
),
t AS (SELECT c.unit_number, c.time_cycles, max(c.time_cycles) OVER (PARTITION BY c.unit_number) AS L, r.true_rul AS tr FROM cur c LEFT JOIN rul_truth r USING (unit_number) WHERE c.split = 'test')
SELECT unit_number, time_cycles, tr IS NOT NULL AS has_truth, COALESCE(tr, 0) AS true_rul,
  CAST(LEAST(CASE WHEN tr IS NOT NULL THEN tr + L - time_cycles ELSE L - time_cycles END, 125) AS INTEGER) AS RUL FROM t
