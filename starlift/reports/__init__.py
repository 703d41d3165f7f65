"""Reports, audits and estimates. Each takes DataFrames and returns a DataFrame."""
