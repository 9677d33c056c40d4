-- The disk limits file.
-- uses: json_file_entries, listed_numbers
SELECT name AS size_key, entry,
       max(number) FILTER (field = 'size_gib') AS size_gb,
       max(number) FILTER (field = 'iops') AS provisioned_iops,
       max(number) FILTER (field = 'burst_iops') AS burst_iops,
       max(number) FILTER (field = 'bw_mbps') AS provisioned_tput_mbps,
       max(number) FILTER (field = 'burst_bw_mbps') AS burst_tput_mbps
FROM json_file_entries LEFT JOIN listed_numbers USING (path, name)
WHERE path = 'limits/disk_limits.json'
GROUP BY ALL
