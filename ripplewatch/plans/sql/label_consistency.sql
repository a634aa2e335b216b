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
)
SELECT scenario, fault_label, rule_label, count(*) AS n_rows FROM r GROUP BY ALL
