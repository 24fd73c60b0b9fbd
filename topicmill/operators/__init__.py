"""DataFrame transformations. Each takes and returns DataFrames, independent of where they are stored."""
