SELECT 'int_item_versions' AS relation, 'currency' AS column_name, CAST(currency AS VARCHAR) AS bad_value, count(*)::BIGINT AS rows FROM int_item_versions WHERE currency IS NOT NULL AND currency NOT IN ('EUR') GROUP BY currency
UNION ALL
SELECT 'int_purchases_classified' AS relation, 'is_in_rapid_repeat_group' AS column_name, CAST(is_in_rapid_repeat_group AS VARCHAR) AS bad_value, count(*)::BIGINT AS rows FROM int_purchases_classified WHERE is_in_rapid_repeat_group IS NOT NULL AND is_in_rapid_repeat_group NOT IN (true, false) GROUP BY is_in_rapid_repeat_group
UNION ALL
SELECT 'int_purchases_classified' AS relation, 'is_rapid_repeat_candidate' AS column_name, CAST(is_rapid_repeat_candidate AS VARCHAR) AS bad_value, count(*)::BIGINT AS rows FROM int_purchases_classified WHERE is_rapid_repeat_candidate IS NOT NULL AND is_rapid_repeat_candidate NOT IN (true, false) GROUP BY is_rapid_repeat_candidate
UNION ALL
SELECT 'int_purchases_classified' AS relation, 'is_first_observed_purchase_in_period' AS column_name, CAST(is_first_observed_purchase_in_period AS VARCHAR) AS bad_value, count(*)::BIGINT AS rows FROM int_purchases_classified WHERE is_first_observed_purchase_in_period IS NOT NULL AND is_first_observed_purchase_in_period NOT IN (true, false) GROUP BY is_first_observed_purchase_in_period
UNION ALL
SELECT 'int_purchases_classified' AS relation, 'is_repeat_purchase_in_period' AS column_name, CAST(is_repeat_purchase_in_period AS VARCHAR) AS bad_value, count(*)::BIGINT AS rows FROM int_purchases_classified WHERE is_repeat_purchase_in_period IS NOT NULL AND is_repeat_purchase_in_period NOT IN (true, false) GROUP BY is_repeat_purchase_in_period
UNION ALL
SELECT 'fct_purchases' AS relation, 'is_first_observed_purchase_in_period' AS column_name, CAST(is_first_observed_purchase_in_period AS VARCHAR) AS bad_value, count(*)::BIGINT AS rows FROM fct_purchases WHERE is_first_observed_purchase_in_period IS NOT NULL AND is_first_observed_purchase_in_period NOT IN (true, false) GROUP BY is_first_observed_purchase_in_period
UNION ALL
SELECT 'fct_purchases' AS relation, 'is_repeat_purchase_in_period' AS column_name, CAST(is_repeat_purchase_in_period AS VARCHAR) AS bad_value, count(*)::BIGINT AS rows FROM fct_purchases WHERE is_repeat_purchase_in_period IS NOT NULL AND is_repeat_purchase_in_period NOT IN (true, false) GROUP BY is_repeat_purchase_in_period
UNION ALL
SELECT 'fct_purchases' AS relation, 'is_in_rapid_repeat_group' AS column_name, CAST(is_in_rapid_repeat_group AS VARCHAR) AS bad_value, count(*)::BIGINT AS rows FROM fct_purchases WHERE is_in_rapid_repeat_group IS NOT NULL AND is_in_rapid_repeat_group NOT IN (true, false) GROUP BY is_in_rapid_repeat_group
UNION ALL
SELECT 'fct_purchases' AS relation, 'is_rapid_repeat_candidate' AS column_name, CAST(is_rapid_repeat_candidate AS VARCHAR) AS bad_value, count(*)::BIGINT AS rows FROM fct_purchases WHERE is_rapid_repeat_candidate IS NOT NULL AND is_rapid_repeat_candidate NOT IN (true, false) GROUP BY is_rapid_repeat_candidate
UNION ALL
SELECT 'fct_purchase_items' AS relation, 'is_first_observed_purchase_in_period' AS column_name, CAST(is_first_observed_purchase_in_period AS VARCHAR) AS bad_value, count(*)::BIGINT AS rows FROM fct_purchase_items WHERE is_first_observed_purchase_in_period IS NOT NULL AND is_first_observed_purchase_in_period NOT IN (true, false) GROUP BY is_first_observed_purchase_in_period
UNION ALL
SELECT 'fct_purchase_items' AS relation, 'is_repeat_purchase_in_period' AS column_name, CAST(is_repeat_purchase_in_period AS VARCHAR) AS bad_value, count(*)::BIGINT AS rows FROM fct_purchase_items WHERE is_repeat_purchase_in_period IS NOT NULL AND is_repeat_purchase_in_period NOT IN (true, false) GROUP BY is_repeat_purchase_in_period
UNION ALL
SELECT 'fct_purchase_items' AS relation, 'is_on_promotion' AS column_name, CAST(is_on_promotion AS VARCHAR) AS bad_value, count(*)::BIGINT AS rows FROM fct_purchase_items WHERE is_on_promotion IS NOT NULL AND is_on_promotion NOT IN (true, false) GROUP BY is_on_promotion
UNION ALL
SELECT 'fct_purchase_items' AS relation, 'has_price' AS column_name, CAST(has_price AS VARCHAR) AS bad_value, count(*)::BIGINT AS rows FROM fct_purchase_items WHERE has_price IS NOT NULL AND has_price NOT IN (true, false) GROUP BY has_price
UNION ALL
SELECT 'fct_purchase_items' AS relation, 'is_in_rapid_repeat_group' AS column_name, CAST(is_in_rapid_repeat_group AS VARCHAR) AS bad_value, count(*)::BIGINT AS rows FROM fct_purchase_items WHERE is_in_rapid_repeat_group IS NOT NULL AND is_in_rapid_repeat_group NOT IN (true, false) GROUP BY is_in_rapid_repeat_group
UNION ALL
SELECT 'fct_purchase_items' AS relation, 'is_rapid_repeat_candidate' AS column_name, CAST(is_rapid_repeat_candidate AS VARCHAR) AS bad_value, count(*)::BIGINT AS rows FROM fct_purchase_items WHERE is_rapid_repeat_candidate IS NOT NULL AND is_rapid_repeat_candidate NOT IN (true, false) GROUP BY is_rapid_repeat_candidate
UNION ALL
SELECT 'dim_item_versions' AS relation, 'is_current' AS column_name, CAST(is_current AS VARCHAR) AS bad_value, count(*)::BIGINT AS rows FROM dim_item_versions WHERE is_current IS NOT NULL AND is_current NOT IN (true, false) GROUP BY is_current
