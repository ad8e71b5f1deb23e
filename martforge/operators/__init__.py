"""Generic DataFrame operators: upserts, surrogate ids, ranking and data checks."""
