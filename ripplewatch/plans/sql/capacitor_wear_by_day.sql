WITH r AS (
  SELECT unit_id, event_time,
         CASE WHEN isfinite(V_in) THEN V_in END AS V_in,
         CASE WHEN isfinite(V_out) THEN V_out END AS V_out,
         CASE WHEN isfinite(V_ripple_pkpk) THEN V_ripple_pkpk END AS V_ripple_pkpk
  FROM readings
  QUALIFY row_number() OVER (PARTITION BY unit_id, boot_id, seq_no ORDER BY received_at) = 1
), d AS (
  SELECT DISTINCT unit_id, duty, capacitance_uf, nominal_esr_ohm, inductance_uh, f_sw_khz
  FROM converters JOIN converter_models USING (model_code)
), i AS (
  SELECT *, (V_in - V_out) * duty * 1000 / (inductance_uh * f_sw_khz) AS ripple_current
  FROM r LEFT JOIN d USING (unit_id)
), e AS (
  SELECT unit_id, CAST(event_time AT TIME ZONE 'UTC' AS DATE) AS day,
         CASE WHEN ripple_current > 0
              THEN (V_ripple_pkpk / ripple_current - 125 / (capacitance_uf * f_sw_khz)) / nominal_esr_ohm END AS ratio
  FROM i
)
SELECT unit_id, day, count(*) AS n_readings, count(ratio) AS n_used, avg(ratio) AS esr_ratio,
       avg(ratio) > 1.5 AS degraded, avg(ratio) >= 4.0 AS failed
FROM e
GROUP BY unit_id, day
