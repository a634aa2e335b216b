WITH first_copy AS (
  SELECT unit_id, boot_id, seq_no, event_time, received_at FROM readings
  QUALIFY row_number() OVER (PARTITION BY unit_id, boot_id, seq_no ORDER BY received_at) = 1
), d AS (
  SELECT *, (epoch_us(received_at) - epoch_us(event_time)) / 1e6 AS delay,
         CAST(timezone('UTC', event_time) AS DATE) AS day
  FROM first_copy
)
SELECT unit_id, day, count(*) AS n_readings, count(*) FILTER (WHERE delay > 3600) AS n_late,
       max(delay) AS max_delay_s
FROM d GROUP BY unit_id, day
