WITH h AS (
  SELECT w.life_id, c.model_code, w.cycle_id, max(w.ESR_internal_truth) / any_value(m.nominal_esr_ohm) AS health
  FROM wear_tests w
  JOIN (SELECT DISTINCT unit_id, model_code FROM converters) c USING (unit_id)
  JOIN (SELECT DISTINCT model_code, nominal_esr_ohm FROM converter_models) m USING (model_code)
  GROUP BY ALL
), lives AS (
  SELECT life_id, model_code, min(cycle_id) FILTER (WHERE health >= 4.0) AS failure_cycle, max(cycle_id) AS last_cycle
  FROM h GROUP BY ALL
), f AS (
  SELECT model_code, failure_cycle AS cycle_id, count(*) AS n_failed
  FROM lives WHERE failure_cycle IS NOT NULL GROUP BY ALL
), r AS (
  SELECT f.model_code, f.cycle_id, count(*) AS at_risk, any_value(f.n_failed) AS n_failed
  FROM f JOIN lives l ON l.model_code = f.model_code AND coalesce(l.failure_cycle, l.last_cycle) >= f.cycle_id
  GROUP BY ALL
)
SELECT model_code, cycle_id, at_risk, n_failed,
       product(1 - n_failed / at_risk) OVER (PARTITION BY model_code ORDER BY cycle_id) AS survival
FROM r
