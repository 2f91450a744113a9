WITH v AS (SELECT reading_id, any_value(unit_number) AS unit_number, any_value(time_cycles) AS time_cycles, any_value(received_at) AS received_at,
  any_value(split) AS split, count(*) AS k, bool_and((sensor_1 IS NULL OR (CAST(sensor_1 AS VARCHAR) ILIKE '%nan')) AND (sensor_2 IS NULL OR (CAST(sensor_2 AS VARCHAR) ILIKE '%nan')) AND (sensor_3 IS NULL OR (CAST(sensor_3 AS VARCHAR) ILIKE '%nan')) AND (sensor_4 IS NULL OR (CAST(sensor_4 AS VARCHAR) ILIKE '%nan')) AND (sensor_5 IS NULL OR (CAST(sensor_5 AS VARCHAR) ILIKE '%nan')) AND (sensor_6 IS NULL OR (CAST(sensor_6 AS VARCHAR) ILIKE '%nan')) AND (sensor_7 IS NULL OR (CAST(sensor_7 AS VARCHAR) ILIKE '%nan')) AND (sensor_8 IS NULL OR (CAST(sensor_8 AS VARCHAR) ILIKE '%nan')) AND (sensor_9 IS NULL OR (CAST(sensor_9 AS VARCHAR) ILIKE '%nan')) AND (sensor_10 IS NULL OR (CAST(sensor_10 AS VARCHAR) ILIKE '%nan')) AND (sensor_11 IS NULL OR (CAST(sensor_11 AS VARCHAR) ILIKE '%nan')) AND (sensor_12 IS NULL OR (CAST(sensor_12 AS VARCHAR) ILIKE '%nan')) AND (sensor_13 IS NULL OR (CAST(sensor_13 AS VARCHAR) ILIKE '%nan')) AND (sensor_14 IS NULL OR (CAST(sensor_14 AS VARCHAR) ILIKE '%nan')) AND (sensor_15 IS NULL OR (CAST(sensor_15 AS VARCHAR) ILIKE '%nan')) AND (sensor_16 IS NULL OR (CAST(sensor_16 AS VARCHAR) ILIKE '%nan')) AND (sensor_17 IS NULL OR (CAST(sensor_17 AS VARCHAR) ILIKE '%nan')) AND (sensor_18 IS NULL OR (CAST(sensor_18 AS VARCHAR) ILIKE '%nan')) AND (sensor_19 IS NULL OR (CAST(sensor_19 AS VARCHAR) ILIKE '%nan')) AND (sensor_20 IS NULL OR (CAST(sensor_20 AS VARCHAR) ILIKE '%nan')) AND (sensor_21 IS NULL OR (CAST(sensor_21 AS VARCHAR) ILIKE '%nan'))) AS empty_ FROM engine_readings GROUP BY reading_id),
r AS (SELECT *, row_number() OVER (PARTITION BY unit_number, time_cycles ORDER BY received_at DESC, reading_id DESC) AS rank_ FROM v)
SELECT reading_id, unit_number, time_cycles, received_at, 'repeat' AS reason FROM (SELECT *, unnest(range(k - 1)) FROM v)
UNION ALL SELECT reading_id, unit_number, time_cycles, received_at, 'superseded' FROM r WHERE rank_ > 1
UNION ALL SELECT reading_id, unit_number, time_cycles, received_at, 'no_sensor_values' FROM v WHERE empty_
UNION ALL SELECT reading_id, unit_number, time_cycles, received_at, 'bad_key' FROM v WHERE time_cycles < 1 OR split NOT IN ('train', 'test')
