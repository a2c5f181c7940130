-- The export reads back as the mart itself.
SELECT * FROM {{mart_bridge}}
