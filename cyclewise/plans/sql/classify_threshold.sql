SELECT *, CASE WHEN risk_label = 'CRITICAL' THEN 'Stop the engine and service it now; failure is imminent.' WHEN risk_label = 'HIGH' THEN 'Schedule maintenance within the next 24 to 48 hours.' WHEN risk_label = 'MEDIUM' THEN 'Service the engine at the next planned maintenance stop.' WHEN risk_label = 'LOW' THEN 'Keep the engine running and continue routine monitoring.' END AS recommendation FROM (SELECT prediction_id, unit_number, predicted_rul, uncertainty, CAST(CASE WHEN predicted_rul IS NULL THEN NULL WHEN (CASE WHEN (CAST(predicted_rul AS VARCHAR) ILIKE '%nan') THEN 0.0 ELSE predicted_rul END) < 50.0 THEN 90.0 WHEN (CASE WHEN (CAST(predicted_rul AS VARCHAR) ILIKE '%nan') THEN 0.0 ELSE predicted_rul END) < 100.0 THEN 60.0 WHEN (CASE WHEN (CAST(predicted_rul AS VARCHAR) ILIKE '%nan') THEN 0.0 ELSE predicted_rul END) < 180.0 THEN 40.0 ELSE 15.0 END AS DOUBLE) AS risk_level, CAST(CASE WHEN predicted_rul IS NULL THEN NULL WHEN (CASE WHEN (CAST(predicted_rul AS VARCHAR) ILIKE '%nan') THEN 0.0 ELSE predicted_rul END) < 50.0 THEN 10.0 WHEN (CASE WHEN (CAST(predicted_rul AS VARCHAR) ILIKE '%nan') THEN 0.0 ELSE predicted_rul END) < 100.0 THEN 40.0 WHEN (CASE WHEN (CAST(predicted_rul AS VARCHAR) ILIKE '%nan') THEN 0.0 ELSE predicted_rul END) < 180.0 THEN 65.0 ELSE NULL END AS DOUBLE) AS maintenance_action, CASE WHEN predicted_rul IS NULL THEN NULL WHEN (CASE WHEN (CAST(predicted_rul AS VARCHAR) ILIKE '%nan') THEN 0.0 ELSE predicted_rul END) < 50.0 THEN 'CRITICAL' WHEN (CASE WHEN (CAST(predicted_rul AS VARCHAR) ILIKE '%nan') THEN 0.0 ELSE predicted_rul END) < 100.0 THEN 'HIGH' WHEN (CASE WHEN (CAST(predicted_rul AS VARCHAR) ILIKE '%nan') THEN 0.0 ELSE predicted_rul END) < 180.0 THEN 'MEDIUM' ELSE 'LOW' END AS risk_label, CASE WHEN predicted_rul IS NULL THEN NULL WHEN (CASE WHEN (CAST(predicted_rul AS VARCHAR) ILIKE '%nan') THEN 0.0 ELSE predicted_rul END) < 50.0 THEN 'IMMEDIATE' WHEN (CASE WHEN (CAST(predicted_rul AS VARCHAR) ILIKE '%nan') THEN 0.0 ELSE predicted_rul END) < 100.0 THEN 'SCHEDULE_SOON' WHEN (CASE WHEN (CAST(predicted_rul AS VARCHAR) ILIKE '%nan') THEN 0.0 ELSE predicted_rul END) < 180.0 THEN 'PLAN_NEXT' ELSE 'MONITOR' END AS action_label FROM rul_predictions)
