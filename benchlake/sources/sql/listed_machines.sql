-- The machine limits file.
-- uses: json_file_entries, listed_numbers
SELECT name AS instance_type, entry,
       max(number) FILTER (field = 'ncpu') AS ncpu,
       max(number) FILTER (field = 'memory_GiB') AS memory_gib,
       max(number) FILTER (field = 'uncached_iops') AS max_iops,
       max(number) FILTER (field = 'uncached_bw_mbps') AS max_tput_mbps
FROM json_file_entries LEFT JOIN listed_numbers USING (path, name)
WHERE path = 'limits/instance_limits.json'
GROUP BY ALL
