SELECT relation, count(reference) AS child_rows, count(*) FILTER (orphan) AS orphan_rows, count(DISTINCT reference) FILTER (orphan) AS orphan_keys
FROM (VALUES ('sales_item'), ('returns_item'), ('inventory_item'), ('returns_sale'), ('runs_vm'), ('runs_disk')) t(relation)
  LEFT JOIN (
    SELECT 'sales_item' AS relation, item_sk::VARCHAR AS reference, item_sk NOT IN (SELECT i_item_sk FROM item_dim) AS orphan FROM channel_sales
    UNION ALL SELECT 'returns_item', item_sk::VARCHAR, item_sk NOT IN (SELECT i_item_sk FROM item_dim) FROM channel_returns
    UNION ALL SELECT 'inventory_item', item_sk::VARCHAR, item_sk NOT IN (SELECT i_item_sk FROM item_dim) FROM inventory
    UNION ALL SELECT 'runs_vm', vm_id::VARCHAR, vm_id NOT IN (SELECT id FROM vm_types) FROM runs
    UNION ALL SELECT 'runs_disk', disk_id::VARCHAR, disk_id NOT IN (SELECT id FROM disk_types) FROM runs
    UNION ALL SELECT 'returns_sale', concat_ws('/', order_number, item_sk, channel), s.item_sk IS NULL
              FROM channel_returns LEFT JOIN channel_sales s USING (channel, order_number, item_sk)) USING (relation)
GROUP BY relation
