SELECT *, inv_after / inv_before AS ratio
FROM (SELECT warehouse_sk, i_item_id,
             coalesce(sum(quantity_on_hand) FILTER (inv_date < DATE '2021-11-15'), 0)::BIGINT AS inv_before,
             coalesce(sum(quantity_on_hand) FILTER (inv_date >= DATE '2021-11-15'), 0)::BIGINT AS inv_after
      FROM inventory JOIN item_dim ON item_sk = i_item_sk
      WHERE inv_date BETWEEN DATE '2021-11-15' - 30 AND DATE '2021-11-15' + 30
      GROUP BY ALL)
WHERE inv_before > 0 AND 6 * inv_after BETWEEN 4 * inv_before AND 9 * inv_before
