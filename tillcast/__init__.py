"""Daily store sales forecasting, data quality checks and drift monitoring on Apache Spark."""

__version__ = "0.1.0"
