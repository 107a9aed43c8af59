SELECT 'stg_item_logs' AS relation, 'log_item_id' AS column_name, CAST(log_item_id AS VARCHAR) AS key_value, count(*)::BIGINT AS occurrences FROM stg_item_logs WHERE log_item_id IS NOT NULL GROUP BY log_item_id HAVING count(*) > 1
UNION ALL
SELECT 'stg_purchase_logs' AS relation, 'purchase_key' AS column_name, CAST(purchase_key AS VARCHAR) AS key_value, count(*)::BIGINT AS occurrences FROM stg_purchase_logs WHERE purchase_key IS NOT NULL GROUP BY purchase_key HAVING count(*) > 1
UNION ALL
SELECT 'int_purchase_items' AS relation, 'purchase_item_key' AS column_name, CAST(purchase_item_key AS VARCHAR) AS key_value, count(*)::BIGINT AS occurrences FROM int_purchase_items WHERE purchase_item_key IS NOT NULL GROUP BY purchase_item_key HAVING count(*) > 1
UNION ALL
SELECT 'int_item_versions' AS relation, 'item_version_key' AS column_name, CAST(item_version_key AS VARCHAR) AS key_value, count(*)::BIGINT AS occurrences FROM int_item_versions WHERE item_version_key IS NOT NULL GROUP BY item_version_key HAVING count(*) > 1
UNION ALL
SELECT 'int_purchase_items_enriched' AS relation, 'purchase_item_key' AS column_name, CAST(purchase_item_key AS VARCHAR) AS key_value, count(*)::BIGINT AS occurrences FROM int_purchase_items_enriched WHERE purchase_item_key IS NOT NULL GROUP BY purchase_item_key HAVING count(*) > 1
UNION ALL
SELECT 'int_purchases_classified' AS relation, 'purchase_key' AS column_name, CAST(purchase_key AS VARCHAR) AS key_value, count(*)::BIGINT AS occurrences FROM int_purchases_classified WHERE purchase_key IS NOT NULL GROUP BY purchase_key HAVING count(*) > 1
UNION ALL
SELECT 'fct_purchases' AS relation, 'purchase_key' AS column_name, CAST(purchase_key AS VARCHAR) AS key_value, count(*)::BIGINT AS occurrences FROM fct_purchases WHERE purchase_key IS NOT NULL GROUP BY purchase_key HAVING count(*) > 1
UNION ALL
SELECT 'fct_purchase_items' AS relation, 'purchase_item_key' AS column_name, CAST(purchase_item_key AS VARCHAR) AS key_value, count(*)::BIGINT AS occurrences FROM fct_purchase_items WHERE purchase_item_key IS NOT NULL GROUP BY purchase_item_key HAVING count(*) > 1
UNION ALL
SELECT 'dim_item_versions' AS relation, 'item_version_key' AS column_name, CAST(item_version_key AS VARCHAR) AS key_value, count(*)::BIGINT AS occurrences FROM dim_item_versions WHERE item_version_key IS NOT NULL GROUP BY item_version_key HAVING count(*) > 1
