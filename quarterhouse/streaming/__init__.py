"""Structured Streaming jobs that keep a warehouse up to date as data arrives.

Corrections can arrive months late, so no stream uses a watermark and late rows are never dropped.
Every micro-batch is applied idempotently and progress is checkpointed inside the warehouse, so a
stream can be stopped and restarted at any time. If the warehouse is already loaded, incoming rows
are deduplicated against the existing silver rows.

`warehouse.start_warehouse` maintains all silver, gold and history tables. Alternatively, the
streams in `feeds` maintain one table each and can run concurrently with each other.
"""
