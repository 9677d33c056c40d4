-- The members of each entry in a JSON file that are JSON numbers.
-- uses: json_file_entries
SELECT e.path, e.name, member.key AS field, member.value::DOUBLE AS number
FROM json_file_entries e, json_each(e.entry) member
WHERE member.type IN ('BIGINT', 'UBIGINT', 'DOUBLE')
