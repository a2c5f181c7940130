SELECT * FROM {{fact_logistics_events}} JOIN {{dates}} ON date_id = date_id_event
