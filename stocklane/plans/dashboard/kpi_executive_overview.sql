SELECT 2025 AS year,
       (SELECT coalesce(sum(trapped_value), 0) FROM {{kpi_capital_trapped}}) AS capital_trapped,
       (SELECT sum(zero_positions) / sum(active_positions) FROM {{kpi_zero_stock_exposure}})
           AS zero_stock_share,
       (SELECT r.fill_rate FROM {{kpi_po_fill_rate}} r) AS fill_rate,
       (SELECT s.sla_breach_share FROM {{kpi_sla_breach_share}} s WHERE flow_type = 'All') AS sla_breach_share
