WITH last AS (SELECT unit_number, max(time_cycles) AS L FROM engine_readings GROUP BY unit_number),
p AS (SELECT DISTINCT ON (prediction_id) * FROM rul_predictions WHERE predicted_rul IS NOT NULL AND NOT (CAST(predicted_rul AS VARCHAR) ILIKE '%nan')),
e AS (SELECT p.model_version, p.predicted_rul - LEAST(t.true_rul + l.L - p.current_cycle, 125) AS err FROM p JOIN rul_truth t USING (unit_number) JOIN last l USING (unit_number) WHERE p.current_cycle <= l.L)
SELECT model_version, count(*) AS n, avg(err * err) AS mse, avg(abs(err)) AS mae, sqrt(avg(err * err)) AS rmse FROM e GROUP BY model_version
