"""Table-level operators: DataFrames in, DataFrame out, composable with ``transform``."""
