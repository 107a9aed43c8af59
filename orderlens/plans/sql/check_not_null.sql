SELECT 'stg_item_logs' AS relation, 'log_item_id' AS column_name, NULL::VARCHAR AS row_key FROM stg_item_logs WHERE log_item_id IS NULL
UNION ALL
SELECT 'stg_item_logs' AS relation, 'item_key' AS column_name, CAST(log_item_id AS VARCHAR) AS row_key FROM stg_item_logs WHERE item_key IS NULL
UNION ALL
SELECT 'stg_item_logs' AS relation, 'time_log_created_utc' AS column_name, CAST(log_item_id AS VARCHAR) AS row_key FROM stg_item_logs WHERE time_log_created_utc IS NULL
UNION ALL
SELECT 'stg_item_logs' AS relation, 'payload_json' AS column_name, CAST(log_item_id AS VARCHAR) AS row_key FROM stg_item_logs WHERE NOT coalesce(json_valid(payload_raw), false)
UNION ALL
SELECT 'stg_promos' AS relation, 'item_key' AS column_name, NULL::VARCHAR AS row_key FROM stg_promos WHERE item_key IS NULL
UNION ALL
SELECT 'stg_promos' AS relation, 'promo_start_date' AS column_name, CAST(item_key AS VARCHAR) AS row_key FROM stg_promos WHERE promo_start_date IS NULL
UNION ALL
SELECT 'stg_promos' AS relation, 'promo_end_date' AS column_name, CAST(item_key AS VARCHAR) AS row_key FROM stg_promos WHERE promo_end_date IS NULL
UNION ALL
SELECT 'stg_promos' AS relation, 'promo_type' AS column_name, CAST(item_key AS VARCHAR) AS row_key FROM stg_promos WHERE promo_type IS NULL
UNION ALL
SELECT 'stg_promos' AS relation, 'discount_percentage' AS column_name, CAST(item_key AS VARCHAR) AS row_key FROM stg_promos WHERE discount_percentage IS NULL
UNION ALL
SELECT 'stg_purchase_logs' AS relation, 'purchase_key' AS column_name, NULL::VARCHAR AS row_key FROM stg_purchase_logs WHERE purchase_key IS NULL
UNION ALL
SELECT 'stg_purchase_logs' AS relation, 'customer_key' AS column_name, CAST(purchase_key AS VARCHAR) AS row_key FROM stg_purchase_logs WHERE customer_key IS NULL
UNION ALL
SELECT 'stg_purchase_logs' AS relation, 'time_order_received_utc' AS column_name, CAST(purchase_key AS VARCHAR) AS row_key FROM stg_purchase_logs WHERE time_order_received_utc IS NULL
UNION ALL
SELECT 'stg_purchase_logs' AS relation, 'total_basket_value' AS column_name, CAST(purchase_key AS VARCHAR) AS row_key FROM stg_purchase_logs WHERE total_basket_value IS NULL
UNION ALL
SELECT 'stg_purchase_logs' AS relation, 'item_basket_json' AS column_name, CAST(purchase_key AS VARCHAR) AS row_key FROM stg_purchase_logs WHERE NOT coalesce(json_valid(item_basket_description_raw), false)
UNION ALL
SELECT 'int_purchase_items' AS relation, 'purchase_item_key' AS column_name, NULL::VARCHAR AS row_key FROM int_purchase_items WHERE purchase_item_key IS NULL
UNION ALL
SELECT 'int_purchase_items' AS relation, 'purchase_key' AS column_name, CAST(purchase_item_key AS VARCHAR) AS row_key FROM int_purchase_items WHERE purchase_key IS NULL
UNION ALL
SELECT 'int_purchase_items' AS relation, 'item_key' AS column_name, CAST(purchase_item_key AS VARCHAR) AS row_key FROM int_purchase_items WHERE item_key IS NULL
UNION ALL
SELECT 'int_purchase_items' AS relation, 'item_count' AS column_name, CAST(purchase_item_key AS VARCHAR) AS row_key FROM int_purchase_items WHERE item_count IS NULL
UNION ALL
SELECT 'int_item_versions' AS relation, 'item_version_key' AS column_name, NULL::VARCHAR AS row_key FROM int_item_versions WHERE item_version_key IS NULL
UNION ALL
SELECT 'int_item_versions' AS relation, 'item_key' AS column_name, CAST(item_version_key AS VARCHAR) AS row_key FROM int_item_versions WHERE item_key IS NULL
UNION ALL
SELECT 'int_item_versions' AS relation, 'valid_from_utc' AS column_name, CAST(item_version_key AS VARCHAR) AS row_key FROM int_item_versions WHERE valid_from_utc IS NULL
UNION ALL
SELECT 'int_item_versions' AS relation, 'is_current' AS column_name, CAST(item_version_key AS VARCHAR) AS row_key FROM int_item_versions WHERE is_current IS NULL
UNION ALL
SELECT 'int_purchase_items_enriched' AS relation, 'purchase_item_key' AS column_name, NULL::VARCHAR AS row_key FROM int_purchase_items_enriched WHERE purchase_item_key IS NULL
UNION ALL
SELECT 'int_purchase_items_enriched' AS relation, 'item_version_key' AS column_name, CAST(purchase_item_key AS VARCHAR) AS row_key FROM int_purchase_items_enriched WHERE item_version_key IS NULL
UNION ALL
SELECT 'int_purchase_items_enriched' AS relation, 'item_count' AS column_name, CAST(purchase_item_key AS VARCHAR) AS row_key FROM int_purchase_items_enriched WHERE item_count IS NULL
UNION ALL
SELECT 'int_purchases_classified' AS relation, 'purchase_key' AS column_name, NULL::VARCHAR AS row_key FROM int_purchases_classified WHERE purchase_key IS NULL
UNION ALL
SELECT 'int_purchases_classified' AS relation, 'customer_key' AS column_name, CAST(purchase_key AS VARCHAR) AS row_key FROM int_purchases_classified WHERE customer_key IS NULL
UNION ALL
SELECT 'int_purchases_classified' AS relation, 'time_order_received_utc' AS column_name, CAST(purchase_key AS VARCHAR) AS row_key FROM int_purchases_classified WHERE time_order_received_utc IS NULL
UNION ALL
SELECT 'int_purchases_classified' AS relation, 'is_in_rapid_repeat_group' AS column_name, CAST(purchase_key AS VARCHAR) AS row_key FROM int_purchases_classified WHERE is_in_rapid_repeat_group IS NULL
UNION ALL
SELECT 'int_purchases_classified' AS relation, 'is_rapid_repeat_candidate' AS column_name, CAST(purchase_key AS VARCHAR) AS row_key FROM int_purchases_classified WHERE is_rapid_repeat_candidate IS NULL
UNION ALL
SELECT 'int_purchases_classified' AS relation, 'rapid_repeat_sequence_number' AS column_name, CAST(purchase_key AS VARCHAR) AS row_key FROM int_purchases_classified WHERE rapid_repeat_sequence_number IS NULL
UNION ALL
SELECT 'int_purchases_classified' AS relation, 'rapid_repeat_group_size' AS column_name, CAST(purchase_key AS VARCHAR) AS row_key FROM int_purchases_classified WHERE rapid_repeat_group_size IS NULL
UNION ALL
SELECT 'int_purchases_classified' AS relation, 'customer_purchase_number_in_period' AS column_name, CAST(purchase_key AS VARCHAR) AS row_key FROM int_purchases_classified WHERE customer_purchase_number_in_period IS NULL
UNION ALL
SELECT 'int_purchases_classified' AS relation, 'is_first_observed_purchase_in_period' AS column_name, CAST(purchase_key AS VARCHAR) AS row_key FROM int_purchases_classified WHERE is_first_observed_purchase_in_period IS NULL
UNION ALL
SELECT 'int_purchases_classified' AS relation, 'is_repeat_purchase_in_period' AS column_name, CAST(purchase_key AS VARCHAR) AS row_key FROM int_purchases_classified WHERE is_repeat_purchase_in_period IS NULL
UNION ALL
SELECT 'fct_purchases' AS relation, 'purchase_key' AS column_name, NULL::VARCHAR AS row_key FROM fct_purchases WHERE purchase_key IS NULL
UNION ALL
SELECT 'fct_purchases' AS relation, 'customer_key' AS column_name, CAST(purchase_key AS VARCHAR) AS row_key FROM fct_purchases WHERE customer_key IS NULL
UNION ALL
SELECT 'fct_purchases' AS relation, 'time_order_received_utc' AS column_name, CAST(purchase_key AS VARCHAR) AS row_key FROM fct_purchases WHERE time_order_received_utc IS NULL
UNION ALL
SELECT 'fct_purchases' AS relation, 'order_date' AS column_name, CAST(purchase_key AS VARCHAR) AS row_key FROM fct_purchases WHERE order_date IS NULL
UNION ALL
SELECT 'fct_purchases' AS relation, 'order_month' AS column_name, CAST(purchase_key AS VARCHAR) AS row_key FROM fct_purchases WHERE order_month IS NULL
UNION ALL
SELECT 'fct_purchases' AS relation, 'customer_purchase_number_in_period' AS column_name, CAST(purchase_key AS VARCHAR) AS row_key FROM fct_purchases WHERE customer_purchase_number_in_period IS NULL
UNION ALL
SELECT 'fct_purchases' AS relation, 'is_first_observed_purchase_in_period' AS column_name, CAST(purchase_key AS VARCHAR) AS row_key FROM fct_purchases WHERE is_first_observed_purchase_in_period IS NULL
UNION ALL
SELECT 'fct_purchases' AS relation, 'is_repeat_purchase_in_period' AS column_name, CAST(purchase_key AS VARCHAR) AS row_key FROM fct_purchases WHERE is_repeat_purchase_in_period IS NULL
UNION ALL
SELECT 'fct_purchases' AS relation, 'delivery_distance_line_meters' AS column_name, CAST(purchase_key AS VARCHAR) AS row_key FROM fct_purchases WHERE delivery_distance_line_meters IS NULL
UNION ALL
SELECT 'fct_purchases' AS relation, 'delivery_distance_line_km' AS column_name, CAST(purchase_key AS VARCHAR) AS row_key FROM fct_purchases WHERE delivery_distance_line_km IS NULL
UNION ALL
SELECT 'fct_purchases' AS relation, 'merchandise_revenue' AS column_name, CAST(purchase_key AS VARCHAR) AS row_key FROM fct_purchases WHERE merchandise_revenue IS NULL
UNION ALL
SELECT 'fct_purchases' AS relation, 'service_fee_revenue' AS column_name, CAST(purchase_key AS VARCHAR) AS row_key FROM fct_purchases WHERE service_fee_revenue IS NULL
UNION ALL
SELECT 'fct_purchases' AS relation, 'gross_order_revenue' AS column_name, CAST(purchase_key AS VARCHAR) AS row_key FROM fct_purchases WHERE gross_order_revenue IS NULL
UNION ALL
SELECT 'fct_purchases' AS relation, 'courier_cost' AS column_name, CAST(purchase_key AS VARCHAR) AS row_key FROM fct_purchases WHERE courier_cost IS NULL
UNION ALL
SELECT 'fct_purchases' AS relation, 'revenue_less_courier_cost' AS column_name, CAST(purchase_key AS VARCHAR) AS row_key FROM fct_purchases WHERE revenue_less_courier_cost IS NULL
UNION ALL
SELECT 'fct_purchases' AS relation, 'is_in_rapid_repeat_group' AS column_name, CAST(purchase_key AS VARCHAR) AS row_key FROM fct_purchases WHERE is_in_rapid_repeat_group IS NULL
UNION ALL
SELECT 'fct_purchases' AS relation, 'is_rapid_repeat_candidate' AS column_name, CAST(purchase_key AS VARCHAR) AS row_key FROM fct_purchases WHERE is_rapid_repeat_candidate IS NULL
UNION ALL
SELECT 'fct_purchases' AS relation, 'rapid_repeat_sequence_number' AS column_name, CAST(purchase_key AS VARCHAR) AS row_key FROM fct_purchases WHERE rapid_repeat_sequence_number IS NULL
UNION ALL
SELECT 'fct_purchases' AS relation, 'rapid_repeat_group_size' AS column_name, CAST(purchase_key AS VARCHAR) AS row_key FROM fct_purchases WHERE rapid_repeat_group_size IS NULL
UNION ALL
SELECT 'fct_purchase_items' AS relation, 'purchase_item_key' AS column_name, NULL::VARCHAR AS row_key FROM fct_purchase_items WHERE purchase_item_key IS NULL
UNION ALL
SELECT 'fct_purchase_items' AS relation, 'purchase_key' AS column_name, CAST(purchase_item_key AS VARCHAR) AS row_key FROM fct_purchase_items WHERE purchase_key IS NULL
UNION ALL
SELECT 'fct_purchase_items' AS relation, 'customer_key' AS column_name, CAST(purchase_item_key AS VARCHAR) AS row_key FROM fct_purchase_items WHERE customer_key IS NULL
UNION ALL
SELECT 'fct_purchase_items' AS relation, 'time_order_received_utc' AS column_name, CAST(purchase_item_key AS VARCHAR) AS row_key FROM fct_purchase_items WHERE time_order_received_utc IS NULL
UNION ALL
SELECT 'fct_purchase_items' AS relation, 'order_date' AS column_name, CAST(purchase_item_key AS VARCHAR) AS row_key FROM fct_purchase_items WHERE order_date IS NULL
UNION ALL
SELECT 'fct_purchase_items' AS relation, 'order_month' AS column_name, CAST(purchase_item_key AS VARCHAR) AS row_key FROM fct_purchase_items WHERE order_month IS NULL
UNION ALL
SELECT 'fct_purchase_items' AS relation, 'customer_purchase_number_in_period' AS column_name, CAST(purchase_item_key AS VARCHAR) AS row_key FROM fct_purchase_items WHERE customer_purchase_number_in_period IS NULL
UNION ALL
SELECT 'fct_purchase_items' AS relation, 'is_first_observed_purchase_in_period' AS column_name, CAST(purchase_item_key AS VARCHAR) AS row_key FROM fct_purchase_items WHERE is_first_observed_purchase_in_period IS NULL
UNION ALL
SELECT 'fct_purchase_items' AS relation, 'is_repeat_purchase_in_period' AS column_name, CAST(purchase_item_key AS VARCHAR) AS row_key FROM fct_purchase_items WHERE is_repeat_purchase_in_period IS NULL
UNION ALL
SELECT 'fct_purchase_items' AS relation, 'basket_position' AS column_name, CAST(purchase_item_key AS VARCHAR) AS row_key FROM fct_purchase_items WHERE basket_position IS NULL
UNION ALL
SELECT 'fct_purchase_items' AS relation, 'item_key' AS column_name, CAST(purchase_item_key AS VARCHAR) AS row_key FROM fct_purchase_items WHERE item_key IS NULL
UNION ALL
SELECT 'fct_purchase_items' AS relation, 'item_count' AS column_name, CAST(purchase_item_key AS VARCHAR) AS row_key FROM fct_purchase_items WHERE item_count IS NULL
UNION ALL
SELECT 'fct_purchase_items' AS relation, 'is_on_promotion' AS column_name, CAST(purchase_item_key AS VARCHAR) AS row_key FROM fct_purchase_items WHERE is_on_promotion IS NULL
UNION ALL
SELECT 'fct_purchase_items' AS relation, 'has_price' AS column_name, CAST(purchase_item_key AS VARCHAR) AS row_key FROM fct_purchase_items WHERE has_price IS NULL
UNION ALL
SELECT 'fct_purchase_items' AS relation, 'is_in_rapid_repeat_group' AS column_name, CAST(purchase_item_key AS VARCHAR) AS row_key FROM fct_purchase_items WHERE is_in_rapid_repeat_group IS NULL
UNION ALL
SELECT 'fct_purchase_items' AS relation, 'is_rapid_repeat_candidate' AS column_name, CAST(purchase_item_key AS VARCHAR) AS row_key FROM fct_purchase_items WHERE is_rapid_repeat_candidate IS NULL
UNION ALL
SELECT 'fct_purchase_items' AS relation, 'rapid_repeat_sequence_number' AS column_name, CAST(purchase_item_key AS VARCHAR) AS row_key FROM fct_purchase_items WHERE rapid_repeat_sequence_number IS NULL
UNION ALL
SELECT 'fct_purchase_items' AS relation, 'rapid_repeat_group_size' AS column_name, CAST(purchase_item_key AS VARCHAR) AS row_key FROM fct_purchase_items WHERE rapid_repeat_group_size IS NULL
UNION ALL
SELECT 'dim_item_versions' AS relation, 'item_version_key' AS column_name, NULL::VARCHAR AS row_key FROM dim_item_versions WHERE item_version_key IS NULL
UNION ALL
SELECT 'dim_item_versions' AS relation, 'item_key' AS column_name, CAST(item_version_key AS VARCHAR) AS row_key FROM dim_item_versions WHERE item_key IS NULL
UNION ALL
SELECT 'dim_item_versions' AS relation, 'item_version_number' AS column_name, CAST(item_version_key AS VARCHAR) AS row_key FROM dim_item_versions WHERE item_version_number IS NULL
UNION ALL
SELECT 'dim_item_versions' AS relation, 'valid_from_utc' AS column_name, CAST(item_version_key AS VARCHAR) AS row_key FROM dim_item_versions WHERE valid_from_utc IS NULL
UNION ALL
SELECT 'dim_item_versions' AS relation, 'is_current' AS column_name, CAST(item_version_key AS VARCHAR) AS row_key FROM dim_item_versions WHERE is_current IS NULL
