-- After the last load the stored mart equals a full build.
SELECT * FROM {{mart_bridge}}
