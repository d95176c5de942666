"""Spokehouse: a bicycle-hire data warehouse on PySpark, from uploaded CSV files to reports."""

__version__ = "0.2.0"
