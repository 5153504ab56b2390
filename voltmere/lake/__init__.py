"""Data lake maintenance: publishing, merging deliveries, compaction and retention."""
