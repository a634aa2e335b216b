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
), h AS (
  SELECT * FROM f WHERE complete AND scenario = 'healthy_profile'
), st AS (
SELECT 'V_out' AS feature, 1 AS position, avg(V_out) AS mean, stddev_pop(V_out) AS std, count(*) AS n_rows FROM h
UNION ALL SELECT 'I_load' AS feature, 2 AS position, avg(I_load) AS mean, stddev_pop(I_load) AS std, count(*) AS n_rows FROM h
UNION ALL SELECT 'V_ripple_pkpk' AS feature, 3 AS position, avg(V_ripple_pkpk) AS mean, stddev_pop(V_ripple_pkpk) AS std, count(*) AS n_rows FROM h
UNION ALL SELECT 'Temp_heatsink' AS feature, 4 AS position, avg(Temp_heatsink) AS mean, stddev_pop(Temp_heatsink) AS std, count(*) AS n_rows FROM h
UNION ALL SELECT 'P_out' AS feature, 5 AS position, avg(P_out) AS mean, stddev_pop(P_out) AS std, count(*) AS n_rows FROM h
UNION ALL SELECT 'Temp_Rise_per_Watt' AS feature, 6 AS position, avg(Temp_Rise_per_Watt) AS mean, stddev_pop(Temp_Rise_per_Watt) AS std, count(*) AS n_rows FROM h
UNION ALL SELECT 'V_out_mean_10' AS feature, 7 AS position, avg(V_out_mean_10) AS mean, stddev_pop(V_out_mean_10) AS std, count(*) AS n_rows FROM h
UNION ALL SELECT 'V_out_std_10' AS feature, 8 AS position, avg(V_out_std_10) AS mean, stddev_pop(V_out_std_10) AS std, count(*) AS n_rows FROM h
UNION ALL SELECT 'V_out_roc' AS feature, 9 AS position, avg(V_out_roc) AS mean, stddev_pop(V_out_roc) AS std, count(*) AS n_rows FROM h
UNION ALL SELECT 'I_load_mean_10' AS feature, 10 AS position, avg(I_load_mean_10) AS mean, stddev_pop(I_load_mean_10) AS std, count(*) AS n_rows FROM h
UNION ALL SELECT 'I_load_std_10' AS feature, 11 AS position, avg(I_load_std_10) AS mean, stddev_pop(I_load_std_10) AS std, count(*) AS n_rows FROM h
UNION ALL SELECT 'I_load_roc' AS feature, 12 AS position, avg(I_load_roc) AS mean, stddev_pop(I_load_roc) AS std, count(*) AS n_rows FROM h
UNION ALL SELECT 'V_ripple_pkpk_mean_10' AS feature, 13 AS position, avg(V_ripple_pkpk_mean_10) AS mean, stddev_pop(V_ripple_pkpk_mean_10) AS std, count(*) AS n_rows FROM h
UNION ALL SELECT 'V_ripple_pkpk_std_10' AS feature, 14 AS position, avg(V_ripple_pkpk_std_10) AS mean, stddev_pop(V_ripple_pkpk_std_10) AS std, count(*) AS n_rows FROM h
UNION ALL SELECT 'V_ripple_pkpk_roc' AS feature, 15 AS position, avg(V_ripple_pkpk_roc) AS mean, stddev_pop(V_ripple_pkpk_roc) AS std, count(*) AS n_rows FROM h
UNION ALL SELECT 'Temp_heatsink_mean_10' AS feature, 16 AS position, avg(Temp_heatsink_mean_10) AS mean, stddev_pop(Temp_heatsink_mean_10) AS std, count(*) AS n_rows FROM h
UNION ALL SELECT 'Temp_heatsink_std_10' AS feature, 17 AS position, avg(Temp_heatsink_std_10) AS mean, stddev_pop(Temp_heatsink_std_10) AS std, count(*) AS n_rows FROM h
UNION ALL SELECT 'Temp_heatsink_roc' AS feature, 18 AS position, avg(Temp_heatsink_roc) AS mean, stddev_pop(Temp_heatsink_roc) AS std, count(*) AS n_rows FROM h
), base AS (
  SELECT feature, CAST(position AS INTEGER) AS position, mean, std, CASE WHEN std = 0 THEN 1e0 ELSE std END AS scale, n_rows FROM st
)
SELECT * FROM base
