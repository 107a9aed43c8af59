SELECT 'fct_purchases' AS relation, purchase_key AS row_key, order_date FROM fct_purchases
WHERE order_date < DATE '2023-01-01' OR order_date >= DATE '2024-01-01'
UNION ALL
SELECT 'fct_purchase_items', purchase_item_key, order_date FROM fct_purchase_items
WHERE order_date < DATE '2023-01-01' OR order_date >= DATE '2024-01-01'
