-- uses: chunk_rows
SELECT file_name, line_no, fields[1]::BIGINT AS c_customer_sk, fields[2] AS c_customer_id, fields[3]::BIGINT AS c_current_addr_sk,
       fields[4] AS c_first_name, fields[5] AS c_last_name, fields[6] AS c_birth_country,
       fields[7]::DATE AS c_last_review_date, fields[8] AS c_email_address
FROM chunk_rows
WHERE table_name = 'customer'
