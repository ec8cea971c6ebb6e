"""Structured Streaming versions of the jobs.

Stateless and windowed jobs use Spark's streaming operators directly.
Order-dependent per-boat jobs (velocity, anchors, collisions) run each
micro-batch through the batch operators inside ``foreachBatch``, with the
per-boat state kept as a versioned table next to the query's checkpoint.
"""
