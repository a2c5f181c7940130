SELECT event_id, from_store_id, to_store_id, flow_type,
       from_store_type, from_country, from_region, to_store_type, to_country, to_region
FROM {{classified_shipments}}
