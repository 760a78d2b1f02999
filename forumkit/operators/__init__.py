"""Table-level operators: plain functions from DataFrames to a DataFrame."""
