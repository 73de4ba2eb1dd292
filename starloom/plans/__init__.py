"""Warehouse business logic, as functions from tables to DataFrames. None of them writes a table."""
