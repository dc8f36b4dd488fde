"""Structured Streaming jobs that keep per-player tables current as activity
rows arrive: lifetime finance totals, first and second transaction times,
and hourly casino totals.

State lives in Spark's checkpointed state store, so a restart resumes from
the last committed micro-batch and no row is counted twice or lost.  Each
micro-batch emits the changed keys with their full current values (update
mode) and :mod:`valuecast.streaming.upsert` replaces them in the stored
table, which makes a replayed batch harmless.
"""
