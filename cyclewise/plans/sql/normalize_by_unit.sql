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
)
SELECT unit_number, time_cycles, (sensor_1 - min(sensor_1) OVER (PARTITION BY unit_number)) / CASE WHEN max(sensor_1) OVER (PARTITION BY unit_number) - min(sensor_1) OVER (PARTITION BY unit_number) = 0 THEN 1.0 ELSE max(sensor_1) OVER (PARTITION BY unit_number) - min(sensor_1) OVER (PARTITION BY unit_number) END AS sensor_1_norm, (sensor_2 - min(sensor_2) OVER (PARTITION BY unit_number)) / CASE WHEN max(sensor_2) OVER (PARTITION BY unit_number) - min(sensor_2) OVER (PARTITION BY unit_number) = 0 THEN 1.0 ELSE max(sensor_2) OVER (PARTITION BY unit_number) - min(sensor_2) OVER (PARTITION BY unit_number) END AS sensor_2_norm, (sensor_3 - min(sensor_3) OVER (PARTITION BY unit_number)) / CASE WHEN max(sensor_3) OVER (PARTITION BY unit_number) - min(sensor_3) OVER (PARTITION BY unit_number) = 0 THEN 1.0 ELSE max(sensor_3) OVER (PARTITION BY unit_number) - min(sensor_3) OVER (PARTITION BY unit_number) END AS sensor_3_norm, (sensor_4 - min(sensor_4) OVER (PARTITION BY unit_number)) / CASE WHEN max(sensor_4) OVER (PARTITION BY unit_number) - min(sensor_4) OVER (PARTITION BY unit_number) = 0 THEN 1.0 ELSE max(sensor_4) OVER (PARTITION BY unit_number) - min(sensor_4) OVER (PARTITION BY unit_number) END AS sensor_4_norm, (sensor_5 - min(sensor_5) OVER (PARTITION BY unit_number)) / CASE WHEN max(sensor_5) OVER (PARTITION BY unit_number) - min(sensor_5) OVER (PARTITION BY unit_number) = 0 THEN 1.0 ELSE max(sensor_5) OVER (PARTITION BY unit_number) - min(sensor_5) OVER (PARTITION BY unit_number) END AS sensor_5_norm, (sensor_6 - min(sensor_6) OVER (PARTITION BY unit_number)) / CASE WHEN max(sensor_6) OVER (PARTITION BY unit_number) - min(sensor_6) OVER (PARTITION BY unit_number) = 0 THEN 1.0 ELSE max(sensor_6) OVER (PARTITION BY unit_number) - min(sensor_6) OVER (PARTITION BY unit_number) END AS sensor_6_norm, (sensor_7 - min(sensor_7) OVER (PARTITION BY unit_number)) / CASE WHEN max(sensor_7) OVER (PARTITION BY unit_number) - min(sensor_7) OVER (PARTITION BY unit_number) = 0 THEN 1.0 ELSE max(sensor_7) OVER (PARTITION BY unit_number) - min(sensor_7) OVER (PARTITION BY unit_number) END AS sensor_7_norm, (sensor_8 - min(sensor_8) OVER (PARTITION BY unit_number)) / CASE WHEN max(sensor_8) OVER (PARTITION BY unit_number) - min(sensor_8) OVER (PARTITION BY unit_number) = 0 THEN 1.0 ELSE max(sensor_8) OVER (PARTITION BY unit_number) - min(sensor_8) OVER (PARTITION BY unit_number) END AS sensor_8_norm, (sensor_9 - min(sensor_9) OVER (PARTITION BY unit_number)) / CASE WHEN max(sensor_9) OVER (PARTITION BY unit_number) - min(sensor_9) OVER (PARTITION BY unit_number) = 0 THEN 1.0 ELSE max(sensor_9) OVER (PARTITION BY unit_number) - min(sensor_9) OVER (PARTITION BY unit_number) END AS sensor_9_norm, (sensor_10 - min(sensor_10) OVER (PARTITION BY unit_number)) / CASE WHEN max(sensor_10) OVER (PARTITION BY unit_number) - min(sensor_10) OVER (PARTITION BY unit_number) = 0 THEN 1.0 ELSE max(sensor_10) OVER (PARTITION BY unit_number) - min(sensor_10) OVER (PARTITION BY unit_number) END AS sensor_10_norm, (sensor_11 - min(sensor_11) OVER (PARTITION BY unit_number)) / CASE WHEN max(sensor_11) OVER (PARTITION BY unit_number) - min(sensor_11) OVER (PARTITION BY unit_number) = 0 THEN 1.0 ELSE max(sensor_11) OVER (PARTITION BY unit_number) - min(sensor_11) OVER (PARTITION BY unit_number) END AS sensor_11_norm, (sensor_12 - min(sensor_12) OVER (PARTITION BY unit_number)) / CASE WHEN max(sensor_12) OVER (PARTITION BY unit_number) - min(sensor_12) OVER (PARTITION BY unit_number) = 0 THEN 1.0 ELSE max(sensor_12) OVER (PARTITION BY unit_number) - min(sensor_12) OVER (PARTITION BY unit_number) END AS sensor_12_norm, (sensor_13 - min(sensor_13) OVER (PARTITION BY unit_number)) / CASE WHEN max(sensor_13) OVER (PARTITION BY unit_number) - min(sensor_13) OVER (PARTITION BY unit_number) = 0 THEN 1.0 ELSE max(sensor_13) OVER (PARTITION BY unit_number) - min(sensor_13) OVER (PARTITION BY unit_number) END AS sensor_13_norm, (sensor_14 - min(sensor_14) OVER (PARTITION BY unit_number)) / CASE WHEN max(sensor_14) OVER (PARTITION BY unit_number) - min(sensor_14) OVER (PARTITION BY unit_number) = 0 THEN 1.0 ELSE max(sensor_14) OVER (PARTITION BY unit_number) - min(sensor_14) OVER (PARTITION BY unit_number) END AS sensor_14_norm, (sensor_15 - min(sensor_15) OVER (PARTITION BY unit_number)) / CASE WHEN max(sensor_15) OVER (PARTITION BY unit_number) - min(sensor_15) OVER (PARTITION BY unit_number) = 0 THEN 1.0 ELSE max(sensor_15) OVER (PARTITION BY unit_number) - min(sensor_15) OVER (PARTITION BY unit_number) END AS sensor_15_norm, (sensor_16 - min(sensor_16) OVER (PARTITION BY unit_number)) / CASE WHEN max(sensor_16) OVER (PARTITION BY unit_number) - min(sensor_16) OVER (PARTITION BY unit_number) = 0 THEN 1.0 ELSE max(sensor_16) OVER (PARTITION BY unit_number) - min(sensor_16) OVER (PARTITION BY unit_number) END AS sensor_16_norm, (sensor_17 - min(sensor_17) OVER (PARTITION BY unit_number)) / CASE WHEN max(sensor_17) OVER (PARTITION BY unit_number) - min(sensor_17) OVER (PARTITION BY unit_number) = 0 THEN 1.0 ELSE max(sensor_17) OVER (PARTITION BY unit_number) - min(sensor_17) OVER (PARTITION BY unit_number) END AS sensor_17_norm, (sensor_18 - min(sensor_18) OVER (PARTITION BY unit_number)) / CASE WHEN max(sensor_18) OVER (PARTITION BY unit_number) - min(sensor_18) OVER (PARTITION BY unit_number) = 0 THEN 1.0 ELSE max(sensor_18) OVER (PARTITION BY unit_number) - min(sensor_18) OVER (PARTITION BY unit_number) END AS sensor_18_norm, (sensor_19 - min(sensor_19) OVER (PARTITION BY unit_number)) / CASE WHEN max(sensor_19) OVER (PARTITION BY unit_number) - min(sensor_19) OVER (PARTITION BY unit_number) = 0 THEN 1.0 ELSE max(sensor_19) OVER (PARTITION BY unit_number) - min(sensor_19) OVER (PARTITION BY unit_number) END AS sensor_19_norm, (sensor_20 - min(sensor_20) OVER (PARTITION BY unit_number)) / CASE WHEN max(sensor_20) OVER (PARTITION BY unit_number) - min(sensor_20) OVER (PARTITION BY unit_number) = 0 THEN 1.0 ELSE max(sensor_20) OVER (PARTITION BY unit_number) - min(sensor_20) OVER (PARTITION BY unit_number) END AS sensor_20_norm, (sensor_21 - min(sensor_21) OVER (PARTITION BY unit_number)) / CASE WHEN max(sensor_21) OVER (PARTITION BY unit_number) - min(sensor_21) OVER (PARTITION BY unit_number) = 0 THEN 1.0 ELSE max(sensor_21) OVER (PARTITION BY unit_number) - min(sensor_21) OVER (PARTITION BY unit_number) END AS sensor_21_norm FROM cur
