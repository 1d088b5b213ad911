"""Retail analytics on Spark: point-of-sale ingestion, data marts, demand forecasts and data quality checks."""
