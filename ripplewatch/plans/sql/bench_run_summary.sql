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
)
SELECT run_id, any_value(scenario) AS scenario, any_value(unit_id) AS unit_id, any_value(started_at) AS started_at,
       count(*) AS n_rows, max("timestamp") - min("timestamp") AS duration_s,
       count(*) FILTER (WHERE fault_label IS NULL) AS n_unlabelled,
       count(*) FILTER (WHERE fault_label = 'Healthy') AS n_healthy,
       count(*) FILTER (WHERE fault_label = 'Capacitor_Degradation') AS n_capacitor,
       count(*) FILTER (WHERE fault_label = 'MOSFET_Degradation') AS n_mosfet,
       count(*) FILTER (WHERE fault_label = 'Overheat') AS n_overheat
FROM b GROUP BY run_id
