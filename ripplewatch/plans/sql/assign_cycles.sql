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
)
SELECT unit_id, boot_id, seq_no, n, CAST(floor((n - 1) / 10) AS BIGINT) AS cycle_id FROM s
