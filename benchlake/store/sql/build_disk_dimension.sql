-- uses: listed_disks
WITH typed AS (SELECT size_key, try_cast(trunc(COLUMNS('_(gb|iops|mbps)$')) AS INTEGER) FROM listed_disks),
counted AS (
  SELECT *, [size_gb, provisioned_iops, burst_iops, provisioned_tput_mbps, burst_tput_mbps] AS limits,
         (5 - list_count(limits))::INTEGER AS missing,
         len([value FOR value IN limits IF value <= 0])::INTEGER AS not_positive,
         missing + not_positive = 0 AS accepted
  FROM typed)
SELECT size_key, CASE WHEN accepted THEN row_number() OVER (PARTITION BY accepted ORDER BY size_gb, size_key) END AS id,
       accepted, missing, not_positive, size_gb, provisioned_iops, burst_iops, provisioned_tput_mbps, burst_tput_mbps
FROM counted
