SELECT 'purchase_logs' AS source, purchase_key AS row_key, item_basket_description AS raw_text,
       CASE WHEN item_basket_description IS NULL THEN 'null' ELSE 'unparseable' END AS reason
FROM purchase_logs WHERE item_basket_description IS NULL OR NOT json_valid(item_basket_description)
UNION ALL
SELECT 'item_logs', log_item_id, payload, CASE WHEN payload IS NULL THEN 'null' ELSE 'unparseable' END
FROM item_logs WHERE payload IS NULL OR NOT json_valid(payload)
