WITH v AS (
  SELECT DISTINCT unit_id, boot_id, seq_no FROM readings
  UNION
  SELECT DISTINCT unit_id, boot_id, 0 AS seq_no FROM readings
), g AS (
  SELECT unit_id, boot_id, seq_no AS after_seq,
         lead(seq_no) OVER (PARTITION BY unit_id, boot_id ORDER BY seq_no) AS before_seq
  FROM v
)
SELECT unit_id, boot_id, after_seq, before_seq, before_seq - after_seq - 1 AS missing
FROM g WHERE before_seq > after_seq + 1
