"""Composed jobs: presets of windows and sources, the calendar feature
tables and backfills, and the early-life training plans."""
