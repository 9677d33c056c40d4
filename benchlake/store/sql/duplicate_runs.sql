SELECT * FROM (
  SELECT unnest(ids) AS id, list_min(ids) AS kept_id, len(ids) AS copies
  FROM (SELECT list(id) AS ids, * EXCLUDE (id) FROM runs GROUP BY ALL))
WHERE id <> kept_id
