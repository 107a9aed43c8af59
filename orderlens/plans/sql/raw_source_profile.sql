SELECT 'purchase_logs' AS source, count(*)::BIGINT AS rows, 'purchase_key' AS key_column,
       count(DISTINCT purchase_key)::BIGINT AS distinct_keys,
       count(*) FILTER (WHERE purchase_key IS NULL)::BIGINT AS null_keys,
       (count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM purchase_logs)))::BIGINT AS repeated_rows,
       'item_basket_description' AS json_column,
       count(*) FILTER (WHERE item_basket_description IS NULL)::BIGINT AS null_json_rows,
       count(*) FILTER (WHERE item_basket_description IS NOT NULL AND NOT json_valid(item_basket_description))::BIGINT
           AS unparseable_json_rows
FROM purchase_logs
UNION ALL
SELECT 'item_logs', count(*), 'log_item_id', count(DISTINCT log_item_id),
       count(*) FILTER (WHERE log_item_id IS NULL),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM item_logs)), 'payload',
       count(*) FILTER (WHERE payload IS NULL),
       count(*) FILTER (WHERE payload IS NOT NULL AND NOT json_valid(payload))
FROM item_logs
UNION ALL
SELECT 'promos', count(*), 'item_key', count(DISTINCT item_key), count(*) FILTER (WHERE item_key IS NULL),
       count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM promos)), NULL, NULL, NULL
FROM promos
