WITH latest AS (
  SELECT unit_number, predicted_rul FROM rul_predictions WHERE predicted_rul IS NOT NULL AND NOT isnan(predicted_rul)
  QUALIFY row_number() OVER (PARTITION BY unit_number ORDER BY scored_at DESC, prediction_id DESC) = 1),
heard AS (SELECT unit_number, time_cycles, epoch_us(min(received_at)) AS heard_at FROM engine_readings GROUP BY ALL),
pace AS (
  SELECT unit_number, (max_by(heard_at, time_cycles) - min_by(heard_at, time_cycles)) / 86400000000.0::DOUBLE / nullif(max(time_cycles) - min(time_cycles), 0) AS days
  FROM heard GROUP BY unit_number),
due AS (
  SELECT unit_number AS engine_id, greatest(0.0::DOUBLE, least(300.0::DOUBLE, predicted_rul)) * CASE WHEN days > 0 THEN days ELSE 0 END AS days_left
  FROM latest LEFT JOIN pace USING (unit_number)),
queue AS (SELECT *, (row_number() OVER (ORDER BY days_left, engine_id) - 1) // 10 AS service_day FROM due)
SELECT engine_id, days_left, service_day, service_day < days_left AS in_time FROM queue
