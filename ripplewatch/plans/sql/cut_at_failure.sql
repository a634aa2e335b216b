WITH raw AS (
  SELECT life_id, unit_id, cycle_id, "timestamp", event_time,
         CASE WHEN isfinite(V_in) THEN V_in END AS V_in,
         CASE WHEN isfinite(V_out) THEN V_out END AS V_out,
         CASE WHEN isfinite(I_load) THEN I_load END AS I_load,
         CASE WHEN isfinite(V_ripple_pkpk) THEN V_ripple_pkpk END AS V_ripple_pkpk,
         CASE WHEN isfinite(Temp_heatsink) THEN Temp_heatsink END AS Temp_heatsink,
         ESR_internal_truth, R_ds_internal_truth
  FROM wear_tests
), w AS (
  SELECT * FROM raw QUALIFY row_number() OVER (PARTITION BY life_id, "timestamp" ORDER BY cycle_id) = 1
), h AS (
  SELECT w.life_id, w.cycle_id, max(w.ESR_internal_truth) / any_value(m.nominal_esr_ohm) AS health
  FROM w LEFT JOIN converters c USING (unit_id) LEFT JOIN converter_models m USING (model_code)
  GROUP BY w.life_id, w.cycle_id
), lives AS (
  SELECT life_id, min(cycle_id) FILTER (WHERE health >= 4e0) AS failure_cycle FROM h GROUP BY life_id
), kept AS (
  SELECT h.*, lives.failure_cycle, lives.failure_cycle IS NOT NULL AS failed
  FROM h JOIN lives USING (life_id)
  WHERE h.cycle_id < 1000 AND (lives.failure_cycle IS NULL OR h.cycle_id < lives.failure_cycle)
), lab AS (
  SELECT w.*, CAST(max(k.cycle_id) OVER (PARTITION BY w.life_id) - w.cycle_id AS BIGINT) AS RUL, k.failed
  FROM w JOIN kept k USING (life_id, cycle_id)
)
SELECT life_id, cycle_id, health, failed FROM kept
