"""Spark ETL and reporting for an outpatient clinic data warehouse."""

__version__ = "0.1.0"
