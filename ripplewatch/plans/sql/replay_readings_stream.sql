WITH raw AS (
  SELECT unit_id, boot_id, seq_no, "timestamp", event_time, received_at,
         CASE WHEN isfinite(V_in) THEN V_in END AS V_in,
         CASE WHEN isfinite(V_out) THEN V_out END AS V_out,
         CASE WHEN isfinite(I_load) THEN I_load END AS I_load,
         CASE WHEN isfinite(V_ripple_pkpk) THEN V_ripple_pkpk END AS V_ripple_pkpk,
         CASE WHEN isfinite(Temp_heatsink) THEN Temp_heatsink END AS Temp_heatsink,
         diag
  FROM readings
)
SELECT *, row_number() OVER (ORDER BY received_at, unit_id, seq_no, boot_id) AS arrival_n FROM raw
