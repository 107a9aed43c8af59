WITH per_item AS (
    SELECT item_key,
           coalesce(sum(CASE WHEN quarter(order_date) = 1 THEN item_count ELSE 0 END), 0)::BIGINT AS q1_units,
           coalesce(sum(CASE WHEN quarter(order_date) = 4 THEN item_count ELSE 0 END), 0)::BIGINT AS q4_units
    FROM fct_purchase_items WHERE quarter(order_date) IN (1, 4) GROUP BY item_key
)
SELECT p.item_key, c.item_name, c.item_category AS current_item_category, p.q1_units, p.q4_units,
       p.q4_units - p.q1_units AS units_absolute_change
FROM per_item p LEFT JOIN current_items c ON p.item_key = c.item_key
ORDER BY abs(units_absolute_change) DESC, item_key NULLS FIRST
