"""Structured Streaming jobs that keep tables current as records arrive.

Each job reads a streaming DataFrame, keeps its state in Spark's state store
(checkpointed under the given checkpoint folder), and upserts every
micro-batch into a keyed table by batch id, so a restart resumes from the
checkpoint without losing or double-applying a batch.
"""
