-- One row per product key.
SELECT product_id, min(category) AS category, min(subcategory) AS subcategory,
       min(abc_class) AS planned_abc, min(xyz_class) AS planned_xyz
FROM {{dim_product}}
GROUP BY product_id
