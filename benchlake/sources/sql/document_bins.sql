-- The bins of each block's latency histogram.
-- uses: document_blocks
SELECT b.id, job_no, jobname, direction, bin.key::BIGINT AS latency, bin.value::BIGINT AS ios
FROM document_blocks b, json_each(json_extract(block, '$.clat_ns.bins')) bin
