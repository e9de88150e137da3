"""DataFrame operators: pure functions from a table bundle to DataFrames."""
