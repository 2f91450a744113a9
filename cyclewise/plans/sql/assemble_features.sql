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
f AS (SELECT unit_number, time_cycles, split, op_setting_1, op_setting_2, op_setting_3, sensor_1, sensor_2, sensor_3, sensor_4, sensor_5, sensor_6, sensor_7, sensor_8, sensor_9, sensor_10, sensor_11, sensor_12, sensor_13, sensor_14, sensor_15, sensor_16, sensor_17, sensor_18, sensor_19, sensor_20, sensor_21, avg(sensor_1) OVER (PARTITION BY unit_number ORDER BY time_cycles ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS sensor_1_roll_mean_5, COALESCE(stddev_samp(sensor_1) OVER (PARTITION BY unit_number ORDER BY time_cycles ROWS BETWEEN 4 PRECEDING AND CURRENT ROW), 0.0) AS sensor_1_roll_std_5, avg(sensor_2) OVER (PARTITION BY unit_number ORDER BY time_cycles ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS sensor_2_roll_mean_5, COALESCE(stddev_samp(sensor_2) OVER (PARTITION BY unit_number ORDER BY time_cycles ROWS BETWEEN 4 PRECEDING AND CURRENT ROW), 0.0) AS sensor_2_roll_std_5, avg(sensor_3) OVER (PARTITION BY unit_number ORDER BY time_cycles ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS sensor_3_roll_mean_5, COALESCE(stddev_samp(sensor_3) OVER (PARTITION BY unit_number ORDER BY time_cycles ROWS BETWEEN 4 PRECEDING AND CURRENT ROW), 0.0) AS sensor_3_roll_std_5, avg(sensor_4) OVER (PARTITION BY unit_number ORDER BY time_cycles ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS sensor_4_roll_mean_5, COALESCE(stddev_samp(sensor_4) OVER (PARTITION BY unit_number ORDER BY time_cycles ROWS BETWEEN 4 PRECEDING AND CURRENT ROW), 0.0) AS sensor_4_roll_std_5, avg(sensor_5) OVER (PARTITION BY unit_number ORDER BY time_cycles ROWS BETWEEN 4 PRECEDING AND CURRENT ROW) AS sensor_5_roll_mean_5, COALESCE(stddev_samp(sensor_5) OVER (PARTITION BY unit_number ORDER BY time_cycles ROWS BETWEEN 4 PRECEDING AND CURRENT ROW), 0.0) AS sensor_5_roll_std_5, avg(sensor_1) OVER (PARTITION BY unit_number ORDER BY time_cycles ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS sensor_1_roll_mean_10, COALESCE(stddev_samp(sensor_1) OVER (PARTITION BY unit_number ORDER BY time_cycles ROWS BETWEEN 9 PRECEDING AND CURRENT ROW), 0.0) AS sensor_1_roll_std_10, avg(sensor_2) OVER (PARTITION BY unit_number ORDER BY time_cycles ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS sensor_2_roll_mean_10, COALESCE(stddev_samp(sensor_2) OVER (PARTITION BY unit_number ORDER BY time_cycles ROWS BETWEEN 9 PRECEDING AND CURRENT ROW), 0.0) AS sensor_2_roll_std_10, avg(sensor_3) OVER (PARTITION BY unit_number ORDER BY time_cycles ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS sensor_3_roll_mean_10, COALESCE(stddev_samp(sensor_3) OVER (PARTITION BY unit_number ORDER BY time_cycles ROWS BETWEEN 9 PRECEDING AND CURRENT ROW), 0.0) AS sensor_3_roll_std_10, avg(sensor_4) OVER (PARTITION BY unit_number ORDER BY time_cycles ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS sensor_4_roll_mean_10, COALESCE(stddev_samp(sensor_4) OVER (PARTITION BY unit_number ORDER BY time_cycles ROWS BETWEEN 9 PRECEDING AND CURRENT ROW), 0.0) AS sensor_4_roll_std_10, avg(sensor_5) OVER (PARTITION BY unit_number ORDER BY time_cycles ROWS BETWEEN 9 PRECEDING AND CURRENT ROW) AS sensor_5_roll_mean_10, COALESCE(stddev_samp(sensor_5) OVER (PARTITION BY unit_number ORDER BY time_cycles ROWS BETWEEN 9 PRECEDING AND CURRENT ROW), 0.0) AS sensor_5_roll_std_10, avg(sensor_1) OVER (PARTITION BY unit_number ORDER BY time_cycles ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS sensor_1_roll_mean_20, COALESCE(stddev_samp(sensor_1) OVER (PARTITION BY unit_number ORDER BY time_cycles ROWS BETWEEN 19 PRECEDING AND CURRENT ROW), 0.0) AS sensor_1_roll_std_20, avg(sensor_2) OVER (PARTITION BY unit_number ORDER BY time_cycles ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS sensor_2_roll_mean_20, COALESCE(stddev_samp(sensor_2) OVER (PARTITION BY unit_number ORDER BY time_cycles ROWS BETWEEN 19 PRECEDING AND CURRENT ROW), 0.0) AS sensor_2_roll_std_20, avg(sensor_3) OVER (PARTITION BY unit_number ORDER BY time_cycles ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS sensor_3_roll_mean_20, COALESCE(stddev_samp(sensor_3) OVER (PARTITION BY unit_number ORDER BY time_cycles ROWS BETWEEN 19 PRECEDING AND CURRENT ROW), 0.0) AS sensor_3_roll_std_20, avg(sensor_4) OVER (PARTITION BY unit_number ORDER BY time_cycles ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS sensor_4_roll_mean_20, COALESCE(stddev_samp(sensor_4) OVER (PARTITION BY unit_number ORDER BY time_cycles ROWS BETWEEN 19 PRECEDING AND CURRENT ROW), 0.0) AS sensor_4_roll_std_20, avg(sensor_5) OVER (PARTITION BY unit_number ORDER BY time_cycles ROWS BETWEEN 19 PRECEDING AND CURRENT ROW) AS sensor_5_roll_mean_20, COALESCE(stddev_samp(sensor_5) OVER (PARTITION BY unit_number ORDER BY time_cycles ROWS BETWEEN 19 PRECEDING AND CURRENT ROW), 0.0) AS sensor_5_roll_std_20, COALESCE(sensor_1 - lag(sensor_1) OVER (PARTITION BY unit_number ORDER BY time_cycles), 0.0) AS sensor_1_diff, COALESCE(sensor_2 - lag(sensor_2) OVER (PARTITION BY unit_number ORDER BY time_cycles), 0.0) AS sensor_2_diff, COALESCE(sensor_3 - lag(sensor_3) OVER (PARTITION BY unit_number ORDER BY time_cycles), 0.0) AS sensor_3_diff, COALESCE(sensor_4 - lag(sensor_4) OVER (PARTITION BY unit_number ORDER BY time_cycles), 0.0) AS sensor_4_diff, COALESCE(sensor_5 - lag(sensor_5) OVER (PARTITION BY unit_number ORDER BY time_cycles), 0.0) AS sensor_5_diff, CAST(LEAST(max(time_cycles) OVER (PARTITION BY unit_number) - time_cycles, 125) AS INTEGER) AS RUL FROM cur),
feat AS (SELECT unit_number, time_cycles, split, [CAST(op_setting_1 AS FLOAT), CAST(op_setting_2 AS FLOAT), CAST(op_setting_3 AS FLOAT), CAST(sensor_1 AS FLOAT), CAST(sensor_2 AS FLOAT), CAST(sensor_3 AS FLOAT), CAST(sensor_4 AS FLOAT), CAST(sensor_5 AS FLOAT), CAST(sensor_6 AS FLOAT), CAST(sensor_7 AS FLOAT), CAST(sensor_8 AS FLOAT), CAST(sensor_9 AS FLOAT), CAST(sensor_10 AS FLOAT), CAST(sensor_11 AS FLOAT), CAST(sensor_12 AS FLOAT), CAST(sensor_13 AS FLOAT), CAST(sensor_14 AS FLOAT), CAST(sensor_15 AS FLOAT), CAST(sensor_16 AS FLOAT), CAST(sensor_17 AS FLOAT), CAST(sensor_18 AS FLOAT), CAST(sensor_19 AS FLOAT), CAST(sensor_20 AS FLOAT), CAST(sensor_21 AS FLOAT), CAST(sensor_1_roll_mean_5 AS FLOAT), CAST(sensor_1_roll_std_5 AS FLOAT), CAST(sensor_2_roll_mean_5 AS FLOAT), CAST(sensor_2_roll_std_5 AS FLOAT), CAST(sensor_3_roll_mean_5 AS FLOAT), CAST(sensor_3_roll_std_5 AS FLOAT), CAST(sensor_4_roll_mean_5 AS FLOAT), CAST(sensor_4_roll_std_5 AS FLOAT), CAST(sensor_5_roll_mean_5 AS FLOAT), CAST(sensor_5_roll_std_5 AS FLOAT), CAST(sensor_1_roll_mean_10 AS FLOAT), CAST(sensor_1_roll_std_10 AS FLOAT), CAST(sensor_2_roll_mean_10 AS FLOAT), CAST(sensor_2_roll_std_10 AS FLOAT), CAST(sensor_3_roll_mean_10 AS FLOAT), CAST(sensor_3_roll_std_10 AS FLOAT), CAST(sensor_4_roll_mean_10 AS FLOAT), CAST(sensor_4_roll_std_10 AS FLOAT), CAST(sensor_5_roll_mean_10 AS FLOAT), CAST(sensor_5_roll_std_10 AS FLOAT), CAST(sensor_1_roll_mean_20 AS FLOAT), CAST(sensor_1_roll_std_20 AS FLOAT), CAST(sensor_2_roll_mean_20 AS FLOAT), CAST(sensor_2_roll_std_20 AS FLOAT), CAST(sensor_3_roll_mean_20 AS FLOAT), CAST(sensor_3_roll_std_20 AS FLOAT), CAST(sensor_4_roll_mean_20 AS FLOAT), CAST(sensor_4_roll_std_20 AS FLOAT), CAST(sensor_5_roll_mean_20 AS FLOAT), CAST(sensor_5_roll_std_20 AS FLOAT), CAST(sensor_1_diff AS FLOAT), CAST(sensor_2_diff AS FLOAT), CAST(sensor_3_diff AS FLOAT), CAST(sensor_4_diff AS FLOAT), CAST(sensor_5_diff AS FLOAT)] AS features, RUL FROM f)
SELECT * FROM feat
