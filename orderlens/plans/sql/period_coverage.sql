SELECT year(time_order_received_utc)::INTEGER AS order_year, count(*)::BIGINT AS purchases,
       count(DISTINCT customer_key)::BIGINT AS customers, any_value(year(time_order_received_utc) = 2023) AS in_period
FROM stg_purchase_logs GROUP BY 1 ORDER BY 1
