SELECT item_key, CAST(d AS DATE) AS promo_day, count(*)::BIGINT AS promotions_in_force
FROM (SELECT item_key, unnest(generate_series(promo_start_date, promo_end_date - INTERVAL 1 DAY, INTERVAL 1 DAY)) AS d
      FROM stg_promos WHERE promo_end_date > promo_start_date)
GROUP BY 1, 2 HAVING count(*) >= 2
