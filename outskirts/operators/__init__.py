"""Table-level operators. Each takes DataFrames and returns DataFrames or a small fitted model."""
