SELECT DISTINCT channel, i_item_id, i_item_desc, i_current_price
FROM channel_sales JOIN item_dim ON item_sk = i_item_sk
WHERE channel IN ('store', 'catalog') AND i_current_price BETWEEN 20 AND 50
  AND item_sk IN (SELECT item_sk FROM inventory
                  WHERE quantity_on_hand BETWEEN 100 AND 500 AND inv_date BETWEEN DATE '2021-10-01' AND DATE '2021-10-01' + 60)
