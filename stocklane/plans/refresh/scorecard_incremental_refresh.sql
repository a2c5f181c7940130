-- After the last load the stored scorecard equals a full build.
SELECT * FROM {{mart_supplier_scorecard}}
