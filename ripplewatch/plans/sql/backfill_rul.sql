SELECT life_id, cycle_id, max(cycle_id) OVER (PARTITION BY life_id) - cycle_id AS RUL
FROM (SELECT DISTINCT life_id, cycle_id FROM wear_tests)
