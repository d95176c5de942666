"""Reports, audits and analyses. Each takes DataFrames, or a loaded warehouse, and returns a DataFrame."""
