WITH customers AS (
    SELECT customer_key,
           max(CASE WHEN is_first_observed_purchase_in_period THEN purchase_key END) AS first_purchase_key,
           max(CASE WHEN is_first_observed_purchase_in_period THEN order_date END) AS first_purchase_date,
           max(CASE WHEN customer_purchase_number_in_period = 2 THEN order_date END) AS second_purchase_date,
           count(*)::BIGINT AS total_purchases_in_2023
    FROM fct_purchases WHERE customer_key IS NOT NULL GROUP BY customer_key
)
SELECT customer_key, first_purchase_key, first_purchase_date, second_purchase_date, total_purchases_in_2023,
       coalesce(first_purchase_date <= DATE '2023-12-01', false) AS eligible_30d,
       coalesce(first_purchase_date <= DATE '2023-12-01'
                AND second_purchase_date <= first_purchase_date + INTERVAL 30 DAY, false) AS returned_within_30d,
       date_diff('day', first_purchase_date, second_purchase_date)::BIGINT AS days_to_second_purchase
FROM customers
