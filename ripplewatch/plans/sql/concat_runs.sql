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
), runs AS (
  SELECT run_id, row_number() OVER (ORDER BY min(started_at), run_id) AS run_order FROM b GROUP BY run_id
)
SELECT b.run_id, b."timestamp", b.scenario, runs.run_order,
       row_number() OVER (ORDER BY runs.run_order, b."timestamp") AS row_n
FROM b JOIN runs USING (run_id)
