"""Structured Streaming versions of the ingest and monitoring jobs.

Every stream keeps its progress in a checkpoint folder and writes through
``foreachBatch``, where each micro-batch replaces its own output partition
(``batch_id=N``).  A batch replayed after a failure therefore rewrites the
same rows instead of adding them again: together with the checkpointed
source offsets this gives exactly-once output across restarts.
"""
