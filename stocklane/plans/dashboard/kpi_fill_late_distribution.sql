SELECT *, suppliers / sum(suppliers) OVER (PARTITION BY metric) AS supplier_share
FROM (
    SELECT metric, least(greatest(floor(round(20 * value, 9)), 0), 20)::INTEGER AS bin, count(*) AS suppliers
    FROM (UNPIVOT {{review_year_suppliers}} ON fill_rate, late_share INTO NAME metric VALUE value)
    GROUP BY ALL
)
