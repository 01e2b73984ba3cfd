"""Multi-step jobs that change stored tables: loads, refreshes, rewrites and change batches."""
