SELECT store_id FROM {{dim_store}} WHERE store_id IS NOT NULL GROUP BY store_id HAVING min(is_dc) = 1
