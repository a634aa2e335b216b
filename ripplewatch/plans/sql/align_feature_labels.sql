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
), f0 AS (
  SELECT *,
         V_out * I_load AS P_out,
         CASE WHEN V_out * I_load + 1e-6 <> 0 THEN (Temp_heatsink - 25e0) / (V_out * I_load + 1e-6) END AS Temp_Rise_per_Watt,
         CASE WHEN count(V_out) OVER w = 10 THEN avg(V_out) OVER w END AS V_out_mean_10,
         CASE WHEN count(V_out) OVER w = 10 THEN stddev_samp(V_out) OVER w END AS V_out_std_10,
         V_out - lag(V_out) OVER (PARTITION BY run_id ORDER BY seq) AS V_out_roc,
         CASE WHEN count(I_load) OVER w = 10 THEN avg(I_load) OVER w END AS I_load_mean_10,
         CASE WHEN count(I_load) OVER w = 10 THEN stddev_samp(I_load) OVER w END AS I_load_std_10,
         I_load - lag(I_load) OVER (PARTITION BY run_id ORDER BY seq) AS I_load_roc,
         CASE WHEN count(V_ripple_pkpk) OVER w = 10 THEN avg(V_ripple_pkpk) OVER w END AS V_ripple_pkpk_mean_10,
         CASE WHEN count(V_ripple_pkpk) OVER w = 10 THEN stddev_samp(V_ripple_pkpk) OVER w END AS V_ripple_pkpk_std_10,
         V_ripple_pkpk - lag(V_ripple_pkpk) OVER (PARTITION BY run_id ORDER BY seq) AS V_ripple_pkpk_roc,
         CASE WHEN count(Temp_heatsink) OVER w = 10 THEN avg(Temp_heatsink) OVER w END AS Temp_heatsink_mean_10,
         CASE WHEN count(Temp_heatsink) OVER w = 10 THEN stddev_samp(Temp_heatsink) OVER w END AS Temp_heatsink_std_10,
         Temp_heatsink - lag(Temp_heatsink) OVER (PARTITION BY run_id ORDER BY seq) AS Temp_heatsink_roc
  FROM s
  WINDOW w AS (PARTITION BY run_id ORDER BY seq ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
), f AS (
  SELECT *, (V_in IS NOT NULL AND V_out IS NOT NULL AND I_load IS NOT NULL AND V_ripple_pkpk IS NOT NULL AND Temp_heatsink IS NOT NULL AND P_out IS NOT NULL AND Temp_Rise_per_Watt IS NOT NULL AND V_out_mean_10 IS NOT NULL AND V_out_std_10 IS NOT NULL AND V_out_roc IS NOT NULL AND I_load_mean_10 IS NOT NULL AND I_load_std_10 IS NOT NULL AND I_load_roc IS NOT NULL AND V_ripple_pkpk_mean_10 IS NOT NULL AND V_ripple_pkpk_std_10 IS NOT NULL AND V_ripple_pkpk_roc IS NOT NULL AND Temp_heatsink_mean_10 IS NOT NULL AND Temp_heatsink_std_10 IS NOT NULL AND Temp_heatsink_roc IS NOT NULL) AS complete FROM f0
)
SELECT run_id, "timestamp", seq, V_out, I_load, V_ripple_pkpk, Temp_heatsink, P_out, Temp_Rise_per_Watt, V_out_mean_10, V_out_std_10, V_out_roc, I_load_mean_10, I_load_std_10, I_load_roc, V_ripple_pkpk_mean_10, V_ripple_pkpk_std_10, V_ripple_pkpk_roc, Temp_heatsink_mean_10, Temp_heatsink_std_10, Temp_heatsink_roc, fault_label
FROM f WHERE complete AND scenario IN ('capacitor_wear', 'mosfet_wear', 'hot_start')
