SELECT reading_id, unit_number, time_cycles, (sensor_1 IS NULL OR (CAST(sensor_1 AS VARCHAR) ILIKE '%nan')) AS sensor_1_is_null, (sensor_2 IS NULL OR (CAST(sensor_2 AS VARCHAR) ILIKE '%nan')) AS sensor_2_is_null, (sensor_3 IS NULL OR (CAST(sensor_3 AS VARCHAR) ILIKE '%nan')) AS sensor_3_is_null, (sensor_4 IS NULL OR (CAST(sensor_4 AS VARCHAR) ILIKE '%nan')) AS sensor_4_is_null, (sensor_5 IS NULL OR (CAST(sensor_5 AS VARCHAR) ILIKE '%nan')) AS sensor_5_is_null, (sensor_6 IS NULL OR (CAST(sensor_6 AS VARCHAR) ILIKE '%nan')) AS sensor_6_is_null, (sensor_7 IS NULL OR (CAST(sensor_7 AS VARCHAR) ILIKE '%nan')) AS sensor_7_is_null, (sensor_8 IS NULL OR (CAST(sensor_8 AS VARCHAR) ILIKE '%nan')) AS sensor_8_is_null, (sensor_9 IS NULL OR (CAST(sensor_9 AS VARCHAR) ILIKE '%nan')) AS sensor_9_is_null, (sensor_10 IS NULL OR (CAST(sensor_10 AS VARCHAR) ILIKE '%nan')) AS sensor_10_is_null, (sensor_11 IS NULL OR (CAST(sensor_11 AS VARCHAR) ILIKE '%nan')) AS sensor_11_is_null, (sensor_12 IS NULL OR (CAST(sensor_12 AS VARCHAR) ILIKE '%nan')) AS sensor_12_is_null, (sensor_13 IS NULL OR (CAST(sensor_13 AS VARCHAR) ILIKE '%nan')) AS sensor_13_is_null, (sensor_14 IS NULL OR (CAST(sensor_14 AS VARCHAR) ILIKE '%nan')) AS sensor_14_is_null, (sensor_15 IS NULL OR (CAST(sensor_15 AS VARCHAR) ILIKE '%nan')) AS sensor_15_is_null, (sensor_16 IS NULL OR (CAST(sensor_16 AS VARCHAR) ILIKE '%nan')) AS sensor_16_is_null, (sensor_17 IS NULL OR (CAST(sensor_17 AS VARCHAR) ILIKE '%nan')) AS sensor_17_is_null, (sensor_18 IS NULL OR (CAST(sensor_18 AS VARCHAR) ILIKE '%nan')) AS sensor_18_is_null, (sensor_19 IS NULL OR (CAST(sensor_19 AS VARCHAR) ILIKE '%nan')) AS sensor_19_is_null, (sensor_20 IS NULL OR (CAST(sensor_20 AS VARCHAR) ILIKE '%nan')) AS sensor_20_is_null, (sensor_21 IS NULL OR (CAST(sensor_21 AS VARCHAR) ILIKE '%nan')) AS sensor_21_is_null FROM engine_readings
