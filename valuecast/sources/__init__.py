"""Readers and writers: stored tables, JSON-lines feeds, cohort CSV files,
JDBC snapshots, partitioned snapshot stores and prediction exports."""
