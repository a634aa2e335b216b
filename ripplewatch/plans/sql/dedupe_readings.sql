WITH t AS (
  SELECT unit_id, count(*) AS n_rows FROM readings GROUP BY unit_id
), d AS (
  SELECT unit_id, count(*) AS n_distinct_rows FROM (SELECT DISTINCT * FROM readings) GROUP BY unit_id
), k AS (
  SELECT unit_id, count(*) AS n_readings FROM (SELECT DISTINCT unit_id, boot_id, seq_no FROM readings) GROUP BY unit_id
)
SELECT t.unit_id, n_rows, n_distinct_rows, n_readings,
       n_rows - n_distinct_rows AS n_exact_repeats, n_distinct_rows - n_readings AS n_retransmits
FROM t JOIN d USING (unit_id) JOIN k USING (unit_id)
