"""Structured Streaming jobs: ingest and running aggregates with checkpoints.

Every query keeps its progress and state in a checkpoint folder, so a
stopped query restarts where it left off: the file source never re-reads a
committed file, aggregation state is restored from the state store, and the
sinks are written per micro-batch in a way that replaying a batch replaces
rather than duplicates its output.
"""
