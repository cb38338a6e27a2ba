"""Structured Streaming versions of the incremental jobs.

Sources are file streams (``spark.readStream``); state lives in the query's
checkpoint folder, so a stopped query started again with the same
checkpoint continues where it left off. Results are written by
``foreachBatch`` into per-epoch folders (``sinks``), which makes every
micro-batch idempotent: a replayed epoch overwrites its own folder.
"""
