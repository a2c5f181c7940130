SELECT supplier_id, fill_rate, late_share, reliability_score,
       CASE WHEN fill_rate + late_share + reliability_score IS NOT NULL
            THEN 40 * (1 - least(greatest(fill_rate, 0), 1)) + 40 * least(greatest(late_share, 0), 1)
                 + 20 * (1 - least(greatest(reliability_score, 0), 1)) END AS risk_score
FROM {{review_year_suppliers}}
