"""Structured Streaming versions of the lake's incremental jobs.

Each job reads its input with ``readStream``, keeps its progress in a
checkpoint folder, and writes through sinks that are exactly-once under
restarts: file sinks (whose commit log hides partial batches), complete-mode
tables rewritten in full, or per-batch folders overwritten by a replayed batch.
"""
