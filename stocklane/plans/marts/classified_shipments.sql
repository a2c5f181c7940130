SELECT e.*,
       CASE WHEN from_store_id IS NULL AND t.is_dc = 1 THEN 'Supplier_to_DC'
            WHEN f.is_dc = 1 AND t.is_store = 1 THEN 'DC_to_Store'
            WHEN f.is_store = 1 AND t.is_dc = 1 THEN 'Store_to_DC'
            WHEN f.is_store = 1 AND t.is_store = 1 THEN 'Store_to_Store'
            ELSE 'Other' END AS flow_type,
       f.store_type AS from_store_type, f.country AS from_country, f.region AS from_region,
       t.store_type AS to_store_type, t.country AS to_country, t.region AS to_region
FROM {{fact_logistics_events}} e
LEFT JOIN {{dim_store}} f ON f.store_id = from_store_id
LEFT JOIN {{dim_store}} t ON t.store_id = to_store_id
