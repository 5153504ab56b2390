"""File and column profiling for choosing partition and clustering keys."""
