WITH valid AS (SELECT * FROM rul_predictions WHERE predicted_rul IS NOT NULL AND NOT isnan(predicted_rul)),
latest AS (SELECT * FROM valid QUALIFY row_number() OVER (PARTITION BY unit_number ORDER BY scored_at DESC, prediction_id DESC) = 1),
last AS (SELECT unit_number, max(time_cycles) AS L FROM engine_readings GROUP BY unit_number),
past AS (
  SELECT DISTINCT p.prediction_id, p.model_version, abs(p.predicted_rul - LEAST(t.true_rul + l.L - p.current_cycle, 125)) AS error
  FROM valid p JOIN rul_truth t USING (unit_number) JOIN last l USING (unit_number)
  WHERE p.current_cycle <= l.L AND NOT isinf(p.predicted_rul)),
share AS (SELECT model_version, error, cume_dist() OVER (PARTITION BY model_version ORDER BY error) AS kept, count(*) OVER (PARTITION BY model_version) AS n FROM past),
widths AS (SELECT model_version, max(n) AS n_past, min(error) AS half_width FROM share WHERE kept >= 0.9 GROUP BY model_version)
SELECT unit_number AS engine_id, model_version, predicted_rul, coalesce(n_past, 0) AS n_past, half_width,
  CASE WHEN half_width IS NOT NULL THEN greatest(predicted_rul - half_width, 0) END AS low,
  CASE WHEN half_width IS NOT NULL THEN greatest(predicted_rul + half_width, 0) END AS high
FROM latest LEFT JOIN widths USING (model_version)
