"""Warehouse models. Each is a function from DataFrames to a DataFrame, and `graph` defines their dependencies."""
