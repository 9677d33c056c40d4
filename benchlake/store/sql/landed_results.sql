-- One row per landed result; its two texts are null unless they are JSON objects.
SELECT DISTINCT landing_id, file_name, landed_at,
       CASE WHEN json_valid(index_data) THEN CASE WHEN json_type(index_data) = 'OBJECT' THEN index_data END END AS index_data,
       CASE WHEN json_valid(run_data) THEN CASE WHEN json_type(run_data) = 'OBJECT' THEN run_data END END AS run_data
FROM run_staging
