SELECT log_item_id, item_key, time_log_created_utc, product_base_price
FROM stg_item_logs WHERE product_base_price IS NULL OR product_base_price <= 0
