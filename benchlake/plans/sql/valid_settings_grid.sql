-- Builds the whole product of the listed values, then clears foreign options and counts the repeats.
-- uses: json_files
WITH lists AS (
  SELECT path[9:-6] AS agenda,
         [CASE WHEN json_type(body, '$.disk_kernel_' || name) = 'ARRAY'
               THEN json_extract(body, '$.disk_kernel_' || name)::VARCHAR ELSE '[null]' END
          FOR name IN ['nr_requests', 'max_sectors_kb', 'read_ahead_kb', 'queue_depth', 'io_scheduler', 'wbt_lat_usec', 'rotational',
                       'mqdeadline_fifo_batch', 'mqdeadline_writes_starved', 'bfq_low_latency']] AS texts,
         [json_extract_string(text, '$[*]') FOR text IN texts] AS words,
         list_transform(words, lambda axis: [try_cast(regexp_extract(word, '^[+-]?\d+$') AS INTEGER) FOR word IN axis]) AS numbers
  FROM json_files WHERE path LIKE 'agendas/%.json'),
combinations AS (
  SELECT agenda, a, b, c, d, coalesce(nullif(e, ''), 'none') AS scheduler, f, g, h, i, j
  FROM lists, unnest(numbers[1]) t1(a), unnest(numbers[2]) t2(b), unnest(numbers[3]) t3(c), unnest(numbers[4]) t4(d),
       unnest(words[5]) t5(e), unnest(numbers[6]) t6(f), unnest(numbers[7]) t7(g), unnest(numbers[8]) t8(h),
       unnest(numbers[9]) t9(i), unnest(numbers[10]) t10(j))
SELECT agenda, coalesce(a, 128) AS kernel_nr_requests, coalesce(b, 512) AS kernel_max_sectors_kb,
       coalesce(c, 128) AS kernel_read_ahead_kb, coalesce(d, 64) AS kernel_queue_depth, scheduler AS kernel_io_scheduler,
       coalesce(f, 0) AS kernel_wbt_lat_usec, coalesce(g, 1) AS kernel_rotational,
       CASE WHEN scheduler = 'mq-deadline' THEN coalesce(h, 16) END AS kernel_mqdeadline_fifo_batch,
       CASE WHEN scheduler = 'mq-deadline' THEN coalesce(i, 2) END AS kernel_mqdeadline_writes_starved,
       CASE WHEN scheduler = 'bfq' THEN coalesce(j, 1) END AS kernel_bfq_low_latency,
       count(*) AS copies
FROM combinations
WHERE scheduler IN ('none', 'mq-deadline', 'bfq')
GROUP BY ALL
