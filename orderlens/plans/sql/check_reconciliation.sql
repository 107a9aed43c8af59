WITH lines AS (
    SELECT purchase_key, sum(calculated_line_value_after_discount) AS calculated_basket_value
    FROM fct_purchase_items GROUP BY purchase_key
)
SELECT p.purchase_key, p.merchandise_revenue, CAST(l.calculated_basket_value AS DECIMAL(28, 4)) AS calculated_basket_value,
       CAST(p.merchandise_revenue - l.calculated_basket_value AS DECIMAL(29, 4)) AS difference
FROM fct_purchases p JOIN lines l ON p.purchase_key = l.purchase_key
WHERE abs(p.merchandise_revenue - l.calculated_basket_value) > 0.0001
