WITH split AS (
  SELECT is_item, id, regexp_extract_all(translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                                         '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
  FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION ALL SELECT true, item_id, text FROM benchmark)),
sizes AS (SELECT DISTINCT least(len(words), 10) AS size FROM split WHERE is_item AND len(words) > 0),
windows AS (
  SELECT is_item, id, size, unnest(generate_series(1, len(words) - size + 1)) AS start,
         unnest([array_to_string(words[i:i + size - 1], ' ') FOR i IN generate_series(1, len(words) - size + 1)]) AS phrase
  FROM split JOIN sizes ON NOT is_item OR size = least(len(words), 10)),
hits AS (
  SELECT d.id, i.id::VARCHAR AS item, unnest(range(d.start, d.start + d.size)) AS word
  FROM windows d JOIN windows i ON d.phrase = i.phrase AND i.is_item AND NOT d.is_item)
SELECT id AS doc_id, n_words, count(DISTINCT word) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256, n_hit > 0 AS contaminated
FROM (SELECT id, len(words) AS n_words FROM split WHERE NOT is_item) LEFT JOIN hits USING (id)
GROUP BY id, n_words
