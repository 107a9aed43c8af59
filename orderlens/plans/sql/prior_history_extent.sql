SELECT count(*)::BIGINT AS purchases, count(DISTINCT customer_key)::BIGINT AS customers,
       min(time_order_received_utc) AS first_timestamp, max(time_order_received_utc) AS last_timestamp
FROM stg_purchase_logs WHERE time_order_received_utc < TIMESTAMP '2023-01-01 00:00:00'
