-- The members of each JSON file; the last of a repeated name counts.
-- uses: json_files
SELECT f.path, member.key AS name, arg_max_null(member.value, member.id) AS entry
FROM json_files f, json_each(f.body) member
GROUP BY ALL
