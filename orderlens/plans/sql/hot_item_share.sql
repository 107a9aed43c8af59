WITH lines AS (SELECT * FROM fct_purchase_items WHERE item_key IS NOT NULL),
per_item AS (
    SELECT order_month, item_key, count(DISTINCT purchase_key) AS item_baskets FROM lines GROUP BY 1, 2
),
top AS (
    SELECT * FROM per_item
    QUALIFY row_number() OVER (PARTITION BY order_month ORDER BY item_baskets DESC, item_key) = 1
),
months AS (SELECT order_month, count(DISTINCT purchase_key) AS baskets FROM lines GROUP BY 1)
SELECT m.order_month, m.baskets::BIGINT AS baskets, t.item_key AS top_item_key,
       t.item_baskets::BIGINT AS top_item_baskets,
       CASE WHEN m.baskets > 0 THEN (2 * t.item_baskets * 10000 + m.baskets) // (2 * m.baskets) / 100.0 END
           AS top_item_share_pct
FROM months m JOIN top t ON m.order_month = t.order_month
ORDER BY m.order_month
