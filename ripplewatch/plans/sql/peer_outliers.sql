WITH raw AS (
  SELECT unit_id, event_time,
         CASE WHEN isfinite(V_out) THEN V_out END AS V_out,
         CASE WHEN isfinite(I_load) THEN I_load END AS I_load,
         CASE WHEN isfinite(V_ripple_pkpk) THEN V_ripple_pkpk END AS V_ripple_pkpk,
         CASE WHEN isfinite(Temp_heatsink) THEN Temp_heatsink END AS Temp_heatsink
  FROM readings
  QUALIFY row_number() OVER (PARTITION BY unit_id, boot_id, seq_no ORDER BY received_at) = 1
), f AS (
  SELECT *, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day, V_out * I_load AS P_out,
         CASE WHEN V_out * I_load + 1e-6 <> 0 THEN (Temp_heatsink - 25e0) / (V_out * I_load + 1e-6) END AS rise
  FROM raw
), long AS (
  SELECT unit_id, day, 'V_out' AS feature, V_out AS x FROM f
  UNION ALL SELECT unit_id, day, 'I_load', I_load FROM f
  UNION ALL SELECT unit_id, day, 'V_ripple_pkpk', V_ripple_pkpk FROM f
  UNION ALL SELECT unit_id, day, 'Temp_heatsink', Temp_heatsink FROM f
  UNION ALL SELECT unit_id, day, 'P_out', P_out FROM f
  UNION ALL SELECT unit_id, day, 'Temp_Rise_per_Watt', rise FROM f
), v AS (
  SELECT unit_id, day, feature, median(x) AS value FROM long WHERE x IS NOT NULL GROUP BY ALL
), u AS (
  SELECT DISTINCT unit_id, model_code FROM converters
), c AS (
  SELECT *, count(*) OVER p AS n_peers, median(value) OVER p AS centre
  FROM v JOIN u USING (unit_id)
  WINDOW p AS (PARTITION BY model_code, day, feature)
), s AS (
  SELECT *, median(abs(value - centre)) OVER (PARTITION BY model_code, day, feature) AS spread FROM c
)
SELECT unit_id, day, feature, model_code, n_peers, value, centre,
       CASE WHEN spread <> 0 THEN (value - centre) / spread END AS deviation
FROM s
