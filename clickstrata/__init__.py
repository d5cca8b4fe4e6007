"""A clickstream lakehouse in plain PySpark: raw JSON to bronze, silver and gold layers, plus supporting jobs."""

__version__ = "0.1.0"
