WITH g_in AS (SELECT *, row_number() OVER () AS rid_,
  CASE WHEN predicted_rul IS NULL THEN NULL ELSE GREATEST(0.0, LEAST(300.0, CASE WHEN (CAST(predicted_rul AS VARCHAR) ILIKE '%nan') THEN 0.0 ELSE predicted_rul END)) END AS r_,
  GREATEST(0.0, LEAST(1.0, COALESCE(CASE WHEN (CAST(uncertainty AS VARCHAR) ILIKE '%nan') THEN NULL ELSE uncertainty END, 0.2))) AS u_
  FROM rul_predictions),
g_deg AS (SELECT *,
  CASE WHEN r_ IS NULL THEN NULL ELSE GREATEST(0.0, LEAST(1.0, ((100.0 - r_) / 100.0))) END AS rul_low,
  CASE WHEN r_ IS NULL THEN NULL ELSE GREATEST(0.0, LEAST(((r_ - 50.0) / 75.0), ((200.0 - r_) / 75.0))) END AS rul_medium,
  CASE WHEN r_ IS NULL THEN NULL ELSE GREATEST(0.0, LEAST(((r_ - 150.0) / 150.0), 1.0)) END AS rul_high,
  GREATEST(0.0, LEAST(1.0, ((0.3 - u_) / 0.3))) AS unc_low,
  GREATEST(0.0, LEAST(((u_ - 0.2) / 0.3), ((0.8 - u_) / 0.30000000000000004))) AS unc_medium,
  GREATEST(0.0, LEAST(((u_ - 0.7) / 0.30000000000000004), 1.0)) AS unc_high
  FROM g_in)
SELECT prediction_id, rul_low, rul_medium, rul_high, unc_low, unc_medium, unc_high FROM g_deg
