SELECT *, row_number() OVER ranking AS supplier_rank,
       underfill_units / nullif(sum(underfill_units) OVER (), 0) AS underfill_share,
       sum(underfill_units) OVER ranking / nullif(sum(underfill_units) OVER (), 0) AS running_share
FROM (SELECT supplier_id, greatest(ordered - received, 0) AS underfill_units
      FROM {{review_year_suppliers}} WHERE ordered IS NOT NULL)
WINDOW ranking AS (ORDER BY underfill_units DESC, supplier_id)
