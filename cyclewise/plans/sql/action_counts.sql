WITH cand AS (SELECT * FROM rul_predictions WHERE predicted_rul IS NOT NULL AND NOT (CAST(predicted_rul AS VARCHAR) ILIKE '%nan')),
latest AS (SELECT * EXCLUDE (rn_) FROM (SELECT *, row_number() OVER (PARTITION BY unit_number ORDER BY scored_at DESC, prediction_id DESC) AS rn_ FROM cand) WHERE rn_ = 1),
g_in AS (SELECT *, row_number() OVER () AS rid_,
  CASE WHEN predicted_rul IS NULL THEN NULL ELSE GREATEST(0.0, LEAST(300.0, CASE WHEN (CAST(predicted_rul AS VARCHAR) ILIKE '%nan') THEN 0.0 ELSE predicted_rul END)) END AS r_,
  GREATEST(0.0, LEAST(1.0, COALESCE(CASE WHEN (CAST(uncertainty AS VARCHAR) ILIKE '%nan') THEN NULL ELSE uncertainty END, 0.2))) AS u_
  FROM latest),
g_deg AS (SELECT *,
  CASE WHEN r_ IS NULL THEN NULL ELSE GREATEST(0.0, LEAST(1.0, ((100.0 - r_) / 100.0))) END AS rul_low,
  CASE WHEN r_ IS NULL THEN NULL ELSE GREATEST(0.0, LEAST(((r_ - 50.0) / 75.0), ((200.0 - r_) / 75.0))) END AS rul_medium,
  CASE WHEN r_ IS NULL THEN NULL ELSE GREATEST(0.0, LEAST(((r_ - 150.0) / 150.0), 1.0)) END AS rul_high,
  GREATEST(0.0, LEAST(1.0, ((0.3 - u_) / 0.3))) AS unc_low,
  GREATEST(0.0, LEAST(((u_ - 0.2) / 0.3), ((0.8 - u_) / 0.30000000000000004))) AS unc_medium,
  GREATEST(0.0, LEAST(((u_ - 0.7) / 0.30000000000000004), 1.0)) AS unc_high
  FROM g_in),
g_act AS (SELECT *,
  CASE WHEN r_ IS NULL THEN NULL ELSE GREATEST(LEAST(rul_low, unc_low), LEAST(rul_low, unc_medium)) END AS risk_critical,
  CASE WHEN r_ IS NULL THEN NULL ELSE GREATEST(LEAST(rul_low, unc_high), LEAST(rul_medium, unc_high)) END AS risk_high,
  CASE WHEN r_ IS NULL THEN NULL ELSE GREATEST(LEAST(rul_medium, unc_low), LEAST(rul_medium, unc_medium), LEAST(rul_high, unc_medium), LEAST(rul_high, unc_high)) END AS risk_medium,
  CASE WHEN r_ IS NULL THEN NULL ELSE LEAST(rul_high, unc_low) END AS risk_low,
  CASE WHEN r_ IS NULL THEN NULL ELSE GREATEST(LEAST(rul_low, unc_low), LEAST(rul_low, unc_medium)) END AS action_immediate,
  CASE WHEN r_ IS NULL THEN NULL ELSE GREATEST(LEAST(rul_low, unc_high), LEAST(rul_medium, unc_high)) END AS action_schedule_soon,
  CASE WHEN r_ IS NULL THEN NULL ELSE GREATEST(LEAST(rul_medium, unc_low), LEAST(rul_medium, unc_medium), LEAST(rul_high, unc_medium), LEAST(rul_high, unc_high)) END AS action_plan_next,
  CASE WHEN r_ IS NULL THEN NULL ELSE LEAST(rul_high, unc_low) END AS action_monitor
  FROM g_deg),
g_curve AS (
  SELECT rid_, 'risk' AS out_, x, GREATEST(LEAST(risk_critical, GREATEST(0.0, LEAST(1.0, ((25.0 - x) / 25.0)))), LEAST(risk_high, GREATEST(0.0, LEAST(((x - 15.0) / 25.0), ((60.0 - x) / 20.0)))), LEAST(risk_medium, GREATEST(0.0, LEAST(((x - 40.0) / 20.0), ((80.0 - x) / 20.0)))), LEAST(risk_low, GREATEST(0.0, LEAST(((x - 70.0) / 30.0), 1.0)))) AS y FROM (
    SELECT *, unnest(list_concat(CAST(range(0, 101) AS DOUBLE[]), [0.0 + risk_critical * 0.0, 25.0 - risk_critical * 25.0, 15.0 + risk_high * 25.0, 60.0 - risk_high * 20.0, 40.0 + risk_medium * 20.0, 80.0 - risk_medium * 20.0, 70.0 + risk_low * 30.0, 100.0 - risk_low * 0.0])) AS x FROM g_act WHERE r_ IS NOT NULL)
  UNION ALL
  SELECT rid_, 'action' AS out_, x, GREATEST(LEAST(action_immediate, GREATEST(0.0, LEAST(1.0, ((20.0 - x) / 20.0)))), LEAST(action_schedule_soon, GREATEST(0.0, LEAST(((x - 10.0) / 25.0), ((55.0 - x) / 20.0)))), LEAST(action_plan_next, GREATEST(0.0, LEAST(((x - 45.0) / 25.0), ((90.0 - x) / 20.0)))), LEAST(action_monitor, GREATEST(0.0, LEAST(((x - 80.0) / 20.0), 1.0)))) AS y FROM (
    SELECT *, unnest(list_concat(CAST(range(0, 101) AS DOUBLE[]), [0.0 + action_immediate * 0.0, 20.0 - action_immediate * 20.0, 10.0 + action_schedule_soon * 25.0, 55.0 - action_schedule_soon * 20.0, 45.0 + action_plan_next * 25.0, 90.0 - action_plan_next * 20.0, 80.0 + action_monitor * 20.0, 100.0 - action_monitor * 0.0])) AS x FROM g_act WHERE r_ IS NOT NULL)),
g_seg AS (SELECT rid_, out_, x, y, lag(x) OVER w AS px, lag(y) OVER w AS py FROM g_curve WINDOW w AS (PARTITION BY rid_, out_ ORDER BY x)),
g_cent AS (SELECT rid_,
  SUM(CASE WHEN out_ = 'risk' THEN (x - px) * (px * (2 * py + y) + x * (py + 2 * y)) / 6 END) / SUM(CASE WHEN out_ = 'risk' THEN (x - px) * (py + y) / 2 END) AS risk_level,
  SUM(CASE WHEN out_ = 'action' THEN (x - px) * (px * (2 * py + y) + x * (py + 2 * y)) / 6 END) / SUM(CASE WHEN out_ = 'action' THEN (x - px) * (py + y) / 2 END) AS maintenance_action
  FROM g_seg WHERE px IS NOT NULL GROUP BY rid_),
g_out AS (SELECT g.*, c.risk_level, c.maintenance_action, CASE WHEN c.risk_level IS NULL THEN NULL WHEN c.risk_level < 25.0 THEN 'CRITICAL' WHEN c.risk_level < 45.0 THEN 'HIGH' WHEN c.risk_level < 70.0 THEN 'MEDIUM' ELSE 'LOW' END AS risk_label, CASE WHEN c.risk_level IS NULL THEN NULL WHEN c.risk_level < 25.0 THEN 'IMMEDIATE' WHEN c.risk_level < 45.0 THEN 'SCHEDULE_SOON' WHEN c.risk_level < 70.0 THEN 'PLAN_NEXT' ELSE 'MONITOR' END AS action_label
  FROM g_act g LEFT JOIN g_cent c USING (rid_)),
snapshot AS (SELECT unit_number AS engine_id, prediction_id, scored_at, current_cycle, predicted_rul,
  COALESCE(CASE WHEN (CAST(uncertainty AS VARCHAR) ILIKE '%nan') THEN NULL ELSE uncertainty END, 0.2) AS uncertainty, model_version,
  risk_level, maintenance_action, risk_label, action_label, CAST(CASE WHEN risk_label = 'LOW' THEN 20 WHEN risk_label = 'MEDIUM' THEN 50 WHEN risk_label = 'HIGH' THEN 75 WHEN risk_label = 'CRITICAL' THEN 95 END AS INTEGER) AS risk_score FROM g_out)
SELECT CAST(row_number() OVER (ORDER BY count(*) DESC, action_label) AS INTEGER) AS rank, action_label, count(*) AS engines FROM snapshot GROUP BY action_label
