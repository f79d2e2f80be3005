"""Reports, one module per subject. Every function is lazy: it takes
DataFrames and returns a DataFrame plan."""
