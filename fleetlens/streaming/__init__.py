"""Structured Streaming jobs whose results do not depend on batching, arrival order or restarts.

Fleet records can arrive days late and must not be dropped, so no result here waits for a
watermark. Instead, each micro-batch commits one version of the job's tables, which later batches
may update. See ``jobs`` for the entry points and the ``.sql`` files for the expected final results.
"""
