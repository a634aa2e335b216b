WITH raw AS (
  SELECT run_id, unit_id, scenario, started_at, "timestamp",
         CASE WHEN isfinite(V_in) THEN V_in END AS V_in,
         CASE WHEN isfinite(V_out) THEN V_out END AS V_out,
         CASE WHEN isfinite(I_load) THEN I_load END AS I_load,
         CASE WHEN isfinite(V_ripple_pkpk) THEN V_ripple_pkpk END AS V_ripple_pkpk,
         CASE WHEN isfinite(Temp_heatsink) THEN Temp_heatsink END AS Temp_heatsink,
         ESR_internal_truth, R_ds_internal_truth, fault_label
  FROM bench_runs
), b AS (
  SELECT * FROM raw
  QUALIFY row_number() OVER (PARTITION BY run_id, "timestamp" ORDER BY unit_id) = 1
), s AS (
  SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY "timestamp") AS seq FROM b
), l AS (
  SELECT b.*, b.ESR_internal_truth / m.nominal_esr_ohm AS esr_ratio, b.R_ds_internal_truth / m.nominal_rds_ohm AS rds_ratio
  FROM b LEFT JOIN converters c USING (unit_id) LEFT JOIN converter_models m USING (model_code)
), r AS (
  SELECT *, CASE WHEN esr_ratio > 1.5e0 THEN 'Capacitor_Degradation'
                 WHEN rds_ratio > 1.3e0 THEN 'MOSFET_Degradation'
                 WHEN Temp_heatsink > 85e0 THEN 'Overheat'
                 ELSE 'Healthy' END AS rule_label
  FROM l
), t AS (
  SELECT fault_label AS truth, rule_label AS pred FROM r WHERE fault_label IS NOT NULL
), classes AS (
  SELECT truth AS class_name FROM t UNION SELECT pred FROM t
), per AS (
  SELECT c.class_name,
         (SELECT count(*) FROM t WHERE truth = c.class_name AND pred = c.class_name) AS tp,
         (SELECT count(*) FROM t WHERE pred = c.class_name) AS n_pred,
         (SELECT count(*) FROM t WHERE truth = c.class_name) AS support
  FROM classes c
), pr AS (
  SELECT class_name, support,
         CASE WHEN n_pred > 0 THEN tp / n_pred ELSE 0e0 END AS precision,
         CASE WHEN support > 0 THEN tp / support ELSE 0e0 END AS recall
  FROM per
), pf AS (
  SELECT *, CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0e0 END AS f1 FROM pr
), tot AS (
  SELECT sum(support) AS total FROM pf
), acc AS (
  SELECT (SELECT count(*) FROM t WHERE truth = pred) / (SELECT count(*) FROM t) AS a
)
SELECT class_name, precision, recall, f1, support FROM pf
UNION ALL SELECT 'accuracy', a, a, a, (SELECT total FROM tot) FROM acc
UNION ALL SELECT 'macro avg', avg(precision), avg(recall), avg(f1), (SELECT total FROM tot) FROM pf
UNION ALL SELECT 'weighted avg', sum(precision * support) / sum(support), sum(recall * support) / sum(support),
                 sum(f1 * support) / sum(support), (SELECT total FROM tot) FROM pf
