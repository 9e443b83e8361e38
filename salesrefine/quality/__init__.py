"""Data quality reports. Each takes a SparkSession and a source: a warehouse or a folder of raw tables."""
