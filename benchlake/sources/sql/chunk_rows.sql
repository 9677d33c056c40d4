-- The well-formed lines of the chunks, with their primary key and the key that they refer to.
-- uses: chunk_lines
SELECT *,
       CASE WHEN table_name LIKE 'customer%' THEN [try_cast(fields[1] AS BIGINT)]
            ELSE [try_cast(fields[2] AS BIGINT), try_cast(fields[4] AS BIGINT)] END AS own_key,
       CASE WHEN table_name = 'store_returns' THEN own_key ELSE [try_cast(fields[3] AS BIGINT)] END AS parent_key
FROM chunk_lines
WHERE table_name IS NOT NULL AND well_formed
