WITH b AS (SELECT DISTINCT purchase_key, item_key FROM fct_purchase_items WHERE item_key IS NOT NULL),
n_items AS (SELECT item_key, count(*) AS n FROM b GROUP BY item_key)
SELECT x.item_key AS item_a_key, y.item_key AS item_b_key, count(*)::BIGINT AS pair_purchases,
       any_value(na.n)::BIGINT AS item_a_purchases, any_value(nb.n)::BIGINT AS item_b_purchases
FROM b x JOIN b y ON x.purchase_key = y.purchase_key AND x.item_key < y.item_key
JOIN n_items na ON x.item_key = na.item_key JOIN n_items nb ON y.item_key = nb.item_key
GROUP BY 1, 2
