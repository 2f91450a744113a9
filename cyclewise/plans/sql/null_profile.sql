SELECT count(*) AS total_rows, count(*) FILTER (WHERE sensor_1 IS NULL OR (CAST(sensor_1 AS VARCHAR) ILIKE '%nan')) AS sensor_1_nulls, count(*) FILTER (WHERE sensor_2 IS NULL OR (CAST(sensor_2 AS VARCHAR) ILIKE '%nan')) AS sensor_2_nulls, count(*) FILTER (WHERE sensor_3 IS NULL OR (CAST(sensor_3 AS VARCHAR) ILIKE '%nan')) AS sensor_3_nulls, count(*) FILTER (WHERE sensor_4 IS NULL OR (CAST(sensor_4 AS VARCHAR) ILIKE '%nan')) AS sensor_4_nulls, count(*) FILTER (WHERE sensor_5 IS NULL OR (CAST(sensor_5 AS VARCHAR) ILIKE '%nan')) AS sensor_5_nulls, count(*) FILTER (WHERE sensor_6 IS NULL OR (CAST(sensor_6 AS VARCHAR) ILIKE '%nan')) AS sensor_6_nulls, count(*) FILTER (WHERE sensor_7 IS NULL OR (CAST(sensor_7 AS VARCHAR) ILIKE '%nan')) AS sensor_7_nulls, count(*) FILTER (WHERE sensor_8 IS NULL OR (CAST(sensor_8 AS VARCHAR) ILIKE '%nan')) AS sensor_8_nulls, count(*) FILTER (WHERE sensor_9 IS NULL OR (CAST(sensor_9 AS VARCHAR) ILIKE '%nan')) AS sensor_9_nulls, count(*) FILTER (WHERE sensor_10 IS NULL OR (CAST(sensor_10 AS VARCHAR) ILIKE '%nan')) AS sensor_10_nulls, count(*) FILTER (WHERE sensor_11 IS NULL OR (CAST(sensor_11 AS VARCHAR) ILIKE '%nan')) AS sensor_11_nulls, count(*) FILTER (WHERE sensor_12 IS NULL OR (CAST(sensor_12 AS VARCHAR) ILIKE '%nan')) AS sensor_12_nulls, count(*) FILTER (WHERE sensor_13 IS NULL OR (CAST(sensor_13 AS VARCHAR) ILIKE '%nan')) AS sensor_13_nulls, count(*) FILTER (WHERE sensor_14 IS NULL OR (CAST(sensor_14 AS VARCHAR) ILIKE '%nan')) AS sensor_14_nulls, count(*) FILTER (WHERE sensor_15 IS NULL OR (CAST(sensor_15 AS VARCHAR) ILIKE '%nan')) AS sensor_15_nulls, count(*) FILTER (WHERE sensor_16 IS NULL OR (CAST(sensor_16 AS VARCHAR) ILIKE '%nan')) AS sensor_16_nulls, count(*) FILTER (WHERE sensor_17 IS NULL OR (CAST(sensor_17 AS VARCHAR) ILIKE '%nan')) AS sensor_17_nulls, count(*) FILTER (WHERE sensor_18 IS NULL OR (CAST(sensor_18 AS VARCHAR) ILIKE '%nan')) AS sensor_18_nulls, count(*) FILTER (WHERE sensor_19 IS NULL OR (CAST(sensor_19 AS VARCHAR) ILIKE '%nan')) AS sensor_19_nulls, count(*) FILTER (WHERE sensor_20 IS NULL OR (CAST(sensor_20 AS VARCHAR) ILIKE '%nan')) AS sensor_20_nulls, count(*) FILTER (WHERE sensor_21 IS NULL OR (CAST(sensor_21 AS VARCHAR) ILIKE '%nan')) AS sensor_21_nulls FROM engine_readings
