"""Transform raw retail sales feeds into a validated star schema with PySpark."""

__version__ = "0.1.0"
