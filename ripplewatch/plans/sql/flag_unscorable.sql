WITH raw AS (
  SELECT unit_id, boot_id, seq_no, "timestamp", event_time, received_at,
         CASE WHEN isfinite(V_in) THEN V_in END AS V_in,
         CASE WHEN isfinite(V_out) THEN V_out END AS V_out,
         CASE WHEN isfinite(I_load) THEN I_load END AS I_load,
         CASE WHEN isfinite(V_ripple_pkpk) THEN V_ripple_pkpk END AS V_ripple_pkpk,
         CASE WHEN isfinite(Temp_heatsink) THEN Temp_heatsink END AS Temp_heatsink,
         diag
  FROM readings
), first_copy AS (
  SELECT * FROM raw
  QUALIFY row_number() OVER (PARTITION BY unit_id, boot_id, seq_no ORDER BY received_at) = 1
), s AS (
  SELECT *, row_number() OVER (PARTITION BY unit_id ORDER BY event_time, boot_id, seq_no) AS n
  FROM first_copy
), f0 AS (
  SELECT *,
         V_out * I_load AS P_out,
         CASE WHEN V_out * I_load + 1e-6 <> 0 THEN (Temp_heatsink - 25e0) / (V_out * I_load + 1e-6) END AS Temp_Rise_per_Watt,
         CASE WHEN count(V_out) OVER w = 10 THEN avg(V_out) OVER w END AS V_out_mean_10,
         CASE WHEN count(V_out) OVER w = 10 THEN stddev_samp(V_out) OVER w END AS V_out_std_10,
         V_out - lag(V_out) OVER (PARTITION BY unit_id ORDER BY n) AS V_out_roc,
         CASE WHEN count(I_load) OVER w = 10 THEN avg(I_load) OVER w END AS I_load_mean_10,
         CASE WHEN count(I_load) OVER w = 10 THEN stddev_samp(I_load) OVER w END AS I_load_std_10,
         I_load - lag(I_load) OVER (PARTITION BY unit_id ORDER BY n) AS I_load_roc,
         CASE WHEN count(V_ripple_pkpk) OVER w = 10 THEN avg(V_ripple_pkpk) OVER w END AS V_ripple_pkpk_mean_10,
         CASE WHEN count(V_ripple_pkpk) OVER w = 10 THEN stddev_samp(V_ripple_pkpk) OVER w END AS V_ripple_pkpk_std_10,
         V_ripple_pkpk - lag(V_ripple_pkpk) OVER (PARTITION BY unit_id ORDER BY n) AS V_ripple_pkpk_roc,
         CASE WHEN count(Temp_heatsink) OVER w = 10 THEN avg(Temp_heatsink) OVER w END AS Temp_heatsink_mean_10,
         CASE WHEN count(Temp_heatsink) OVER w = 10 THEN stddev_samp(Temp_heatsink) OVER w END AS Temp_heatsink_std_10,
         Temp_heatsink - lag(Temp_heatsink) OVER (PARTITION BY unit_id ORDER BY n) AS Temp_heatsink_roc
  FROM s
  WINDOW w AS (PARTITION BY unit_id ORDER BY n ROWS BETWEEN 9 PRECEDING AND CURRENT ROW)
), f AS (
  SELECT *, (V_in IS NOT NULL AND V_out IS NOT NULL AND I_load IS NOT NULL AND V_ripple_pkpk IS NOT NULL AND Temp_heatsink IS NOT NULL AND P_out IS NOT NULL AND Temp_Rise_per_Watt IS NOT NULL AND V_out_mean_10 IS NOT NULL AND V_out_std_10 IS NOT NULL AND V_out_roc IS NOT NULL AND I_load_mean_10 IS NOT NULL AND I_load_std_10 IS NOT NULL AND I_load_roc IS NOT NULL AND V_ripple_pkpk_mean_10 IS NOT NULL AND V_ripple_pkpk_std_10 IS NOT NULL AND V_ripple_pkpk_roc IS NOT NULL AND Temp_heatsink_mean_10 IS NOT NULL AND Temp_heatsink_std_10 IS NOT NULL AND Temp_heatsink_roc IS NOT NULL) AS complete FROM f0
), m AS (
  SELECT *,
         max(CASE WHEN complete THEN n END) OVER (PARTITION BY unit_id ORDER BY n ROWS BETWEEN 10 PRECEDING AND CURRENT ROW) AS feature_n,
         avg(V_out) OVER b AS V_out_mean,
         stddev_samp(V_out) OVER b AS V_out_std,
         avg(V_ripple_pkpk) OVER b AS V_ripple_pkpk_mean,
         avg(Temp_heatsink) OVER b AS Temp_heatsink_mean
  FROM f
  WINDOW b AS (PARTITION BY unit_id ORDER BY n ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
), r AS (
  SELECT *,
         CASE WHEN feature_n IS NULL THEN 'no complete feature row in the buffer'
              WHEN V_out_mean IS NULL OR V_out_std IS NULL OR V_ripple_pkpk_mean IS NULL OR Temp_heatsink_mean IS NULL
              THEN 'buffer statistic missing: ' || concat_ws(', ',
                   CASE WHEN V_out_mean IS NULL THEN 'V_out_mean' END,
                   CASE WHEN V_out_std IS NULL THEN 'V_out_std' END,
                   CASE WHEN V_ripple_pkpk_mean IS NULL THEN 'V_ripple_pkpk_mean' END,
                   CASE WHEN Temp_heatsink_mean IS NULL THEN 'Temp_heatsink_mean' END)
         END AS reason
  FROM m WHERE n >= 11
)
SELECT unit_id, boot_id, seq_no, n, reason IS NOT NULL AS unscorable, reason FROM r
