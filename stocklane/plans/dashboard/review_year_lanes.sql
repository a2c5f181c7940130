SELECT * FROM {{mart_dc_flows}} WHERE regexp_full_match(yearmonth, '2025(0[1-9]|1[0-2])')
