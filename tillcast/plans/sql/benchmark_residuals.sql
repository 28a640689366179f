SELECT *, 100 * residual / sales_amount AS pct_error FROM $benchmark
