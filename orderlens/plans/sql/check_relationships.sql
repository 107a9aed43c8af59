SELECT 'int_purchase_items' AS relation, 'purchase_key' AS column_name, CAST(x.purchase_key AS VARCHAR) AS orphan_value FROM int_purchase_items x WHERE x.purchase_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM stg_purchase_logs y WHERE y.purchase_key = x.purchase_key)
UNION ALL
SELECT 'int_purchase_items' AS relation, 'item_key' AS column_name, CAST(x.item_key AS VARCHAR) AS orphan_value FROM int_purchase_items x WHERE x.item_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM int_item_versions y WHERE y.item_key = x.item_key)
UNION ALL
SELECT 'int_purchase_items_enriched' AS relation, 'purchase_item_key' AS column_name, CAST(x.purchase_item_key AS VARCHAR) AS orphan_value FROM int_purchase_items_enriched x WHERE x.purchase_item_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM int_purchase_items y WHERE y.purchase_item_key = x.purchase_item_key)
UNION ALL
SELECT 'fct_purchase_items' AS relation, 'purchase_key' AS column_name, CAST(x.purchase_key AS VARCHAR) AS orphan_value FROM fct_purchase_items x WHERE x.purchase_key IS NOT NULL AND NOT EXISTS (SELECT 1 FROM fct_purchases y WHERE y.purchase_key = x.purchase_key)
