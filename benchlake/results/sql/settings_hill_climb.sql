-- uses: configuration_means
WITH RECURSIVE moves AS (
  SELECT a.id, b.id AS next_id, b.speed AS next_speed
  FROM configuration_means a JOIN configuration_means b USING (vm_id, disk_id, workload_id)
  WHERE b.speed > a.speed
    AND len([i FOR i IN range(1, 7) IF a.numbers[i] <> b.numbers[i]])
        + (a.scheduler <> b.scheduler OR a.numbers[7:9]::VARCHAR <> b.numbers[7:9]::VARCHAR)::INTEGER = 1
  QUALIFY row_number() OVER (PARTITION BY a.id ORDER BY b.speed DESC, b.id) = 1),
walks AS (
  SELECT id AS start_id, id AS end_id, 0 AS moves, speed AS start_bw, speed AS end_bw,
         max(speed) OVER (PARTITION BY vm_id, disk_id, workload_id) AS best_bw
  FROM configuration_means
  UNION ALL
  SELECT start_id, next_id, walks.moves + 1, start_bw, next_speed, best_bw FROM walks JOIN moves ON moves.id = end_id)
SELECT * EXCLUDE (best_bw), end_bw = best_bw AS reaches_best
FROM walks
WHERE end_id NOT IN (SELECT id FROM moves)
