WITH observed AS (SELECT 'residual' AS variable, residual AS x FROM $benchmark)
SELECT * EXCLUDE (variable) FROM $histogram
