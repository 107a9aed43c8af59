SELECT item_key, item_version_key, item_version_number, valid_from_utc, item_name, brand_name, item_category,
       number_of_units, weight_in_grams, product_base_price, currency, vat_rate_percentage
FROM current_items
