"""A Spark sales data warehouse that builds a star schema and analytics from CRM and ERP feeds."""

__version__ = "0.1.0"
