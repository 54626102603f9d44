"""Domain-agnostic DataFrame operations: keys, merges, constraint checks and grouping."""
