-- uses: run_outcomes
SELECT r.id AS run_id, iops, bandwidth * 1024 / 1000000 AS mbps,
       least(max_iops, provisioned_iops) AS cap_iops, least(max_tput_mbps, provisioned_tput_mbps) AS cap_mbps,
       CASE WHEN cap_iops > 0 THEN iops / cap_iops END AS iops_used, CASE WHEN cap_mbps > 0 THEN mbps / cap_mbps END AS mbps_used,
       CASE WHEN max_tput_mbps < provisioned_tput_mbps THEN 'vm' ELSE 'disk' END AS tput_limited_by,
       mbps > provisioned_tput_mbps AS bursting
FROM run_outcomes r JOIN vm_types v ON v.id = vm_id JOIN disk_types d ON d.id = disk_id
