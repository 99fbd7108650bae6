"""Table operators: DataFrame in, DataFrame out (or a write at the edge)."""
