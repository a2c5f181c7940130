SELECT * FROM {{mart_dc_flows}} WHERE flow_type = 'DC_to_Store'
